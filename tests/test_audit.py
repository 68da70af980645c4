"""The load audit agrees, outcome by outcome, with the jobs and tables it summarises."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from enermart.plans import audit, exchange, lmp, sites, spot_power
from enermart.sources.tables import market_docs
from tests.oracle import duckdb_rows

OUTCOMES = {"captured", "loaded", "repeat", "unreadable", "withheld", "pending", "alert"}


@pytest.fixture(scope="module")
def audit_rows(spark, sf001):
    docs = market_docs(spark, sf001)
    with audit.decoded(docs) as held:
        return [r.asDict() for r in audit.report_findings(docs, held).collect()]


@pytest.fixture(scope="module")
def summary(spark, sf001):
    return {(r["feed"], r["day"], r["outcome"]): (r["reason"], r["rows"]) for r in audit.load_audit(spark, sf001).collect()}


def _pick(rows, feed, outcome, reason=None):
    """Rows per day of one feed and outcome, summed over reasons unless one is named."""
    out: Counter = Counter()
    for r in rows:
        if r["feed"] == feed and r["outcome"] == outcome and (reason is None or r["reason"] == reason):
            out[r["day"]] += r["rows"]
    return dict(out)


def test_one_row_per_feed_day_outcome_and_reason(audit_rows):
    keys = Counter((r["feed"], r["day"], r["outcome"], r["reason"]) for r in audit_rows)
    assert max(keys.values()) == 1
    assert {r["outcome"] for r in audit_rows} <= OUTCOMES
    assert all(r["rows"] is not None and r["rows"] > 0 for r in audit_rows)


def test_captures_count_every_stored_file(audit_rows, sf001):
    _, expected = duckdb_rows(sf001, "SELECT feed, file_date, count(*) FROM market_docs GROUP BY ALL")
    got = {(r["feed"], r["day"]): r["rows"] for r in audit_rows if r["outcome"] == "captured"}
    assert got == {(f, d): n for f, d, n in expected}


def test_withheld_documents_match_the_quarantine(spark, sf001, audit_rows):
    quarantined = (exchange.exchange_quarantine(spark, sf001)
                   .groupBy("file_date").agg(F.sum("bad_rows").alias("n")).collect())
    assert _pick(audit_rows, "ice_xml", "withheld") == {r[0]: r[1] for r in quarantined}


def test_tables_from_shared_decoding_equal_the_loads(spark, sf001, audit_rows):
    for feed, table, day, load in [("ice_xml", "exchange_settlements", "sale_date", exchange.exchange_settlements_load),
                                   ("nodal_xml", "nodal_futures", "sale_date", exchange.nodal_futures_load),
                                   ("power_spot_html", "megawatt_daily", "delivery_date", spot_power.megawatt_daily_load)]:
        assert _pick(audit_rows, feed, "loaded", table) == {r[0]: r[1] for r in load(spark, sf001).groupBy(day).count().collect()}


def test_summary_has_one_row_per_feed_day_and_outcome(spark, sf001, audit_rows, summary):
    total: Counter = Counter()
    for r in audit_rows:
        total[r["feed"], r["day"], r["outcome"]] += r["rows"]
    assert {k: rows for k, (_, rows) in summary.items() if k[0] not in ("lmp", "site_pages")} == total
    assert len(summary) == audit.load_audit(spark, sf001).count()
    both = [reason for (feed, _, outcome), (reason, _) in summary.items() if (feed, outcome) == ("settle_csv", "loaded")]
    assert any("basis_swaps: " in reason and "; nodal_gas_prices: " in reason for reason in both)


def test_summary_covers_prices_and_missing_pages(spark, sf001, summary):
    prices = {r[0]: r[1] for r in lmp.lmp_day_ahead_load(spark, sf001).groupBy("day").count().collect()}
    assert {day: rows for (feed, day, outcome), (_, rows) in summary.items() if (feed, outcome) == ("lmp", "loaded")} == prices
    missing = {url.split("#")[0] for (url,) in sites.broken_links(spark, sf001).select("url").collect()}
    found = sum(rows for (feed, _, outcome), (_, rows) in summary.items() if (feed, outcome) == ("site_pages", "alert"))
    assert found >= len(missing) and (found > 0) == bool(missing)
