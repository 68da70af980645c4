"""Manifests and monthly indexes checked against brute-force versions computed in the test.

The manifests are recomputed page by page with a plain ``html.parser`` link
collector (independent of the library's element decoder); the monthly indexes
are recomputed with pandas from the collected daily tables they summarise.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from html.parser import HTMLParser
from urllib.parse import unquote, urljoin, urlsplit

import pandas as pd
import pytest

from enermart.plans import sites, spot_gas, spot_power
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


class _Links(HTMLParser):
    """Every ``a`` element in document order as (href or None, text inside it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.links: list[list] = []
        self.open: list | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.open = [dict(attrs).get("href"), ""]
            self.links.append(self.open)

    def handle_endtag(self, tag):
        if tag == "a":
            self.open = None

    def handle_data(self, data):
        if self.open is not None and self.lasttag not in ("script", "style"):
            self.open[1] += data


def page_links(html: str) -> list[list]:
    parser = _Links()
    parser.feed(html)
    parser.close()
    return parser.links


def stored_pages(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "site_pages.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_calendar_manifest_matches_page_by_page(spark, name):
    folder = os.path.join(data_root(), name)
    expected = []
    for page in stored_pages(folder).itertuples():
        if "/calendar?date=" not in page.url:
            continue
        hrefs = [h for h, text in page_links(page.html) if text == "PDF" and h is not None]
        if not hrefs:
            continue
        day = dt.datetime.strptime(page.url.split("date=")[1][:8], "%m/%d/%y").date()
        parts = urlsplit(page.url)
        expected.append((page.page_id, day, f"{parts.scheme}://{parts.netloc}{hrefs[0]}",
                         f"{day.year} Daily Calendar/{day.month}-{day.day}-{day:%y}.pdf"))
    got = _rows(sites.calendar_manifest(spark, folder), ["page_id", "page_date", "url", "path"])
    assert got == sorted(expected)
    assert expected


@pytest.mark.parametrize("name", FOLDERS)
def test_exchange_manifest_matches_page_by_page(spark, name):
    folder = os.path.join(data_root(), name)
    expected = []
    for page in stored_pages(folder).itertuples():
        if not page.url.endswith("/market-data") or page.http_status != 200:
            continue
        found = [(h, text) for h, text in page_links(page.html) if h is not None]

        def first(pred):
            return next((urljoin(page.url, h.replace(" ", "%20")) for h, text in found if pred(h, text)), None)

        futures = first(lambda h, t: "futures" in h.lower())
        name_ = unquote(urlsplit(futures).path.rsplit("/", 1)[-1]) if futures else None
        expected.append((page.page_id, futures, name_,
                         first(lambda h, t: "Contract Specification" in t),
                         first(lambda h, t: "Contract & Node List" in t)))
    got = _rows(sites.exchange_manifest(spark, folder),
                ["page_id", "futures_url", "file_name", "spec_url", "node_list_url"])
    assert got == sorted(expected, key=lambda r: tuple((x is None, x) for x in r))
    assert expected


def _same(a, b) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
            (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _assert_same_rows(got: list[tuple], expected: list[tuple], nkeys: int) -> None:
    """Same rows, matched on their first ``nkeys`` values, measures compared with a float tolerance."""
    def key(row):
        return tuple(str(x) for x in row[:nkeys])
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.mark.parametrize("name", FOLDERS)
def test_power_monthly_index_summarises_the_daily_table(spark, name):
    folder = os.path.join(data_root(), name)
    daily = spot_power.megawatt_daily_load(spark, folder).select(
        "source", "region", "hub", "period", "delivery_date", "index").toPandas()
    daily["delivery_month"] = daily["delivery_date"].map(lambda d: d.replace(day=1))
    daily["index"] = daily["index"].map(lambda v: None if v is None else float(v))
    expected = []
    for keys, grp in daily.groupby(["source", "region", "hub", "period", "delivery_month"], dropna=False):
        priced = grp[grp["index"].notna()]
        avg = float(priced["index"].mean()) if len(priced) else None
        expected.append((*keys, avg, int(priced["delivery_date"].nunique())))
    got = [tuple(r) for r in spot_power.power_monthly_index(spark, folder).select(
        "source", "region", "hub", "period", "delivery_month", "avg_index", "days").collect()]
    _assert_same_rows(got, expected, 5)
    assert expected


@pytest.mark.parametrize("name", FOLDERS)
def test_gas_monthly_hub_index_summarises_fresh_reports(spark, name):
    folder = os.path.join(data_root(), name)
    quotes = spot_gas.gas_spot_rows(spark, folder).select(
        "source", "file_date", "hub_id", "midpoint", "volume").toPandas()
    heads = spot_gas.gas_report_headers(spark, folder).select(
        "source", "file_date", "trade_date", "flow_date").toPandas()
    fresh = heads[heads["file_date"] == heads["trade_date"]]
    q = quotes.merge(fresh, on=["source", "file_date"])
    q["flow_month"] = q["flow_date"].map(lambda d: d.replace(day=1))
    expected = []
    for (source, hub_id, month), grp in q.groupby(["source", "hub_id", "flow_month"], dropna=False):
        priced = grp[grp["midpoint"].notna()]
        avg = float(sum(float(v) for v in priced["midpoint"]) / len(priced)) if len(priced) else None
        vols = [float(v) for v in grp["volume"] if v is not None and not (isinstance(v, float) and math.isnan(v))]
        total = sum(vols) if vols else None
        expected.append((source, hub_id, month, avg, total, int(priced["flow_date"].nunique())))
    got = [(r["source"], r["hub_id"], r["flow_month"], r["avg_midpoint"],
            None if r["total_volume"] is None else float(r["total_volume"]), r["days"])
           for r in spot_gas.gas_monthly_hub_index(spark, folder).collect()]
    _assert_same_rows(got, expected, 3)
    assert expected
