"""The load audit: one row per feed, day and outcome, with a reason and a row count.

Outcomes are ``captured`` (captures of a file, archives of prices), ``loaded`` (rows of a
table), ``repeat`` (holiday re-issues kept out), ``unreadable`` (files that do
not parse), ``withheld`` (documents, files or row groups rejected as malformed),
``pending`` (days waiting for the next file) and ``alert`` (data-quality
findings on rows that still load, and linked pages that were never stored).
Every outcome is a DataFrame of the jobs themselves, so the audit needs no log
files.  Each report is decoded once, for its table and for all findings on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.plans.exchange import _captures, anchored_rows, bad_documents, exchange_settlements, ice_documents
from enermart.plans.exchange import nodal_futures, nodal_groups
from enermart.plans.futures import gas_futures, report_dates
from enermart.plans.lmp import day_ahead_hub_prices
from enermart.plans.settlements import basis_swaps, nodal_gas_prices, settle_csv_status
from enermart.plans.sites import unstored_targets
from enermart.plans.spot_gas import (flow_slots, gas_daily, gas_reports, header_alerts, hub_changes, hub_rows,
                                     report_headers, table_rows)
from enermart.plans.spot_power import megawatt_daily, power_nodes, title_alerts
from enermart.sources.futures_json import futures_files
from enermart.sources.settle_csv import settle_files, settle_lines
from enermart.sources.tables import lmp_rows, market_docs, site_pages
from enermart.streaming.merge import run_folder


def _rows(df: DataFrame, feed: str, day: str, outcome, reason, rows=None) -> DataFrame:
    outcome_col = outcome if isinstance(outcome, F.Column) else F.lit(outcome)
    reason_col = reason if isinstance(reason, F.Column) else F.lit(reason)
    rows_col = rows if rows is not None else F.lit(1)
    return df.select(F.lit(feed).alias("feed"), F.col(day).alias("day"), outcome_col.alias("outcome"),
                     reason_col.cast("string").alias("reason"), rows_col.cast("bigint").alias("rows"))


def _loaded(table: DataFrame, feed: str, day: str, name: str) -> DataFrame:
    return (table.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "day", F.lit("loaded").alias("outcome"),
                    F.lit(name).alias("reason"), "rows"))


@contextmanager
def decoded(docs: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Every feed's decoded rows, held while the audit is written and released after it.

    Spark also takes the held rows of futures and settlement files wherever a
    job's plan has the same steps, so those jobs are called as they are.
    """
    held = {
        "futures": futures_files(docs).persist(StorageLevel.MEMORY_AND_DISK),
        "settlements": settle_lines(settle_files(docs)).persist(StorageLevel.MEMORY_AND_DISK),
        "exchange": anchored_rows(ice_documents(_captures(docs, "ice_xml"))).persist(StorageLevel.MEMORY_AND_DISK),
        "nodal": nodal_groups(_captures(docs, "nodal_xml")).persist(StorageLevel.MEMORY_AND_DISK),
        "gas": table_rows(gas_reports(docs)),
        "power": power_nodes(docs),
    }
    try:
        yield held
    finally:
        for rows in held.values():
            rows.unpersist()


def report_findings(docs: DataFrame, held: dict[str, DataFrame]) -> DataFrame:
    """Findings on captured reports: feed, day, outcome, reason and rows, once for each reason."""
    parts = [
        docs.groupBy("feed", F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        .select("feed", "day", F.lit("captured").alias("outcome"), F.lit("captures").alias("reason"), "rows"),
        _loaded(gas_futures(docs), "futures_json", "sale_date", "gas_futures"),
        _loaded(basis_swaps(docs), "settle_csv", "sales_date", "basis_swaps"),
        _loaded(nodal_gas_prices(docs), "settle_csv", "sales_date", "nodal_gas_prices"),
        _loaded(exchange_settlements(docs, held["exchange"]), "ice_xml", "sale_date", "exchange_settlements"),
        _loaded(nodal_futures(docs, held["nodal"]), "nodal_xml", "sale_date", "nodal_futures"),
        _loaded(megawatt_daily(docs, held["power"]), "power_spot_html", "delivery_date", "megawatt_daily"),
        _loaded(gas_daily(docs, rows=held["gas"]), "gas_spot_html", "report_date", "gas_daily"),
    ]
    files = held["futures"]
    parts.append(_rows(files.filter(F.col("status") == "repeat"), "futures_json", "file_date", "repeat",
                       "update date differs from file date"))
    parts.append(_rows(files.filter(F.col("status") == "unreadable"), "futures_json", "file_date", "unreadable",
                       "no capture parses as JSON"))
    parts.append(_rows(report_dates(files).filter(F.col("report_date").isNull()), "futures_json", "sale_date",
                       "pending", F.concat(F.lit("next business day file "), F.col("next_status"))))
    csv = settle_csv_status(docs)
    parts.append(_rows(csv.filter(F.col("status") != "fresh"), "settle_csv", "file_date",
                       F.when(F.col("status") == "repeat", "repeat").otherwise("withheld"),
                       F.concat(F.lit("trade dates "), F.col("status"))))
    ice = bad_documents(held["exchange"])
    parts.append(_rows(ice, "ice_xml", "file_date", "withheld",
                       F.concat(F.lit("row widths "), F.array_join(F.transform("widths", lambda w: w.cast("string")), ",")),
                       F.col("bad_rows")))
    groups = held["nodal"]
    n = F.size("cells")
    parts.append(_rows(groups.filter(n % 9 != 0), "nodal_xml", "file_date", "withheld",
                       "cell group not a multiple of nine", F.ceil(n / 9)))
    reports = gas_reports(docs)
    rows = held["gas"]
    headers = report_headers(rows)
    parts.append(_rows(header_alerts(headers), "gas_spot_html", "file_date", "alert",
                       F.concat(F.lit("header check "), F.col("check"))))
    parts.append(_rows(hub_changes(reports, hub_rows(rows)), "gas_spot_html", "file_date", "alert",
                       F.concat(F.lit("hub "), F.col("change"))))
    parts.append(_rows(flow_slots(headers).filter(F.col("holiday")), "gas_spot_html", "slot_date", "alert",
                       "holiday slot"))
    parts.append(_rows(flow_slots(headers).filter(F.col("holiday").isNull()), "gas_spot_html", "slot_date",
                       "pending", "next slot not arrived"))
    parts.append(_rows(title_alerts(held["power"]), "power_spot_html", "file_date", "alert", "title date unreadable"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "day", "outcome", "reason").agg(F.sum("rows").alias("rows"))


def price_findings(prices: DataFrame) -> DataFrame:
    """Archives that hold prices of a day, and the rows of the day-ahead table."""
    archives = prices.select(F.col("opr_date").alias("day"), "doc_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return (archives.select(F.lit("lmp").alias("feed"), "day", F.lit("captured").alias("outcome"), F.lit("archives").alias("reason"), "rows")
            .unionByName(_loaded(day_ahead_hub_prices(prices), "lmp", "day", "lmp_day_ahead")))


def page_findings(pages: DataFrame) -> DataFrame:
    """Stored pages by the day they were fetched, and pages that their links name but that were never stored."""
    fetched = pages.select("page_id", F.to_date("fetched_at").alias("day"))
    missing = unstored_targets(pages).join(fetched, "page_id").select("day", "target").distinct()
    return (_rows(fetched, "site_pages", "day", "captured", "pages")
            .unionByName(_rows(missing, "site_pages", "day", "alert", "linked pages not stored")))


def by_outcome(findings: DataFrame) -> DataFrame:
    """One row per feed, day and outcome; several reasons are listed with the rows of each."""
    each = F.array_sort(F.collect_list(F.struct("reason", "rows")))
    told = F.when(F.size("each") == 1, F.col("each")[0]["reason"]).otherwise(
        F.array_join(F.transform("each", lambda e: F.concat_ws(": ", e["reason"], e["rows"])), "; "))
    return (findings.groupBy("feed", "day", "outcome").agg(each.alias("each"), F.sum("rows").alias("rows"))
            .select("feed", "day", "outcome", told.alias("reason"), "rows"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What was captured, loaded, kept out or flagged, by feed, day and outcome, written to the shared checkpoint folder."""
    docs, stored = market_docs(spark, folder), f"{run_folder(spark, 'load_audit')}/audit"
    with decoded(docs) as held:
        findings = report_findings(docs, held).unionByName(price_findings(lmp_rows(spark, folder))).unionByName(page_findings(site_pages(spark, folder)))
        audit = by_outcome(findings)
        audit.write.parquet(stored)
    return spark.read.schema(audit.schema).parquet(stored)
