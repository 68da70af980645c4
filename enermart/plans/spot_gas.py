"""Gas spot report jobs: hub quotes, report headers, flow slots, holidays, alerts and the daily table.

A gas spot report is an HTML table: a ``TITLE_1`` cell with the units, header
notes (national average price, trade date, flow date), a ``COLUMNHEAD`` row
naming the columns, ``UNDERLINE`` rows that start a region and data rows whose
cells have class ``ROW_1`` or ``ROW_2``.  Two header layouts exist; both put a
label cell and its value in one row, so headers are read by label.

On a holiday the publisher re-issues the previous report.  A repeated report
keeps its flow date but takes a new slot (the capture day plus one business
day), and is flagged as a holiday slot when the next slot repeats its flow
date.  Monday rows are copied to the preceding weekend days.

Element rows are partitioned by document once; assembling table rows, the
region fill-down and per-document headers then reuse that partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enermart.functions.dates import bd_offset, month_index, nearest_year_date, safe_make_date, weekday
from enermart.functions.text import PRICE, clean_number
from enermart.operators.latest import latest_per_key
from enermart.sources.html import html_nodes
from enermart.sources.tables import market_docs, spread_by

DOC = ["doc_id", "source", "file_date"]
DATA_CLASSES = ("ROW_1", "ROW_2")
DATA_WIDTH = 7
NATIONAL_HUB = "National"


def gas_reports(docs: DataFrame) -> DataFrame:
    """One capture per source and file date of the gas spot feed: the latest captured."""
    caps = docs.filter(F.col("feed") == "gas_spot_html").select(*DOC, "captured_at", "content")
    return latest_per_key(spread_by(caps, "source", "file_date"), ["source", "file_date"], ["captured_at", "doc_id"])


def table_rows(reports: DataFrame) -> DataFrame:
    """Table rows of every report: row position, row class and the row's cells (class, text) in order."""
    nodes = html_nodes(reports.select(*DOC, "content"), DOC, "content", partition_by="doc_id", persist=False)
    key = F.when(F.col("tag") == "tr", F.col("pos")).otherwise(F.col("row_pos"))
    cell = F.when(F.col("tag").isin("td", "th"),
                  F.struct("pos", F.col("attrs")["class"].alias("cls"), F.col("text").alias("text")))
    rows = (nodes.filter(key.isNotNull())
            .groupBy(*DOC, key.alias("row"))
            .agg(F.max(F.when(F.col("tag") == "tr", F.col("attrs")["class"])).alias("row_class"),
                 F.sort_array(F.collect_list(cell)).alias("cells")))
    # Headers, hub rows and national rows all read these rows: keeping the
    # compact rows (not the elements, whose inner text repeats on every
    # ancestor) means each report is decoded once and little is held.
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _after_label(label: str) -> F.Column:
    first = F.lower(F.trim(F.get(F.col("cells"), 0)["text"]))
    return F.when(first.startswith(label.lower()), F.trim(F.get(F.col("cells"), 1)["text"]))


def _month_day(raw) -> tuple[F.Column, F.Column]:
    """Month and day of ``11/23`` or ``23-Nov``."""
    slash = r"^\s*(\d{1,2})/(\d{1,2})\s*$"
    dash = r"^\s*(\d{1,2})-([A-Za-z]{3})[A-Za-z]*\s*$"
    month = F.coalesce(F.when(raw.rlike(slash), F.regexp_extract(raw, slash, 1).cast("int")),
                       F.when(raw.rlike(dash), month_index(F.regexp_extract(raw, dash, 2))))
    day = F.coalesce(F.when(raw.rlike(slash), F.regexp_extract(raw, slash, 2).cast("int")),
                     F.when(raw.rlike(dash), F.regexp_extract(raw, dash, 1).cast("int")))
    return month, day


def report_headers(rows: DataFrame) -> DataFrame:
    """Header of every report from its rows: units, national price, raw and parsed trade and flow dates."""
    title = F.when(F.get(F.col("cells"), 0)["cls"] == "TITLE_1", F.get(F.col("cells"), 0)["text"])
    national = F.when(F.upper(F.get(F.col("cells"), 0)["text"]).contains("NATIONAL AVERAGE PRICE"),
                      F.get(F.col("cells"), 0)["text"])
    heads = (rows.groupBy(*DOC)
             .agg(F.min_by(title, F.when(title.isNotNull(), F.col("row"))).alias("title"),
                  F.min_by(national, F.when(national.isNotNull(), F.col("row"))).alias("national"),
                  F.min_by(_after_label("Trade date"), F.when(_after_label("Trade date").isNotNull(), F.col("row")))
                  .alias("trade_date_raw"),
                  F.min_by(_after_label("Flow date"), F.when(_after_label("Flow date").isNotNull(), F.col("row")))
                  .alias("flow_date_raw")))
    t_month, t_day = _month_day(F.col("trade_date_raw"))
    f_month, f_day = _month_day(F.col("flow_date_raw"))
    file_year = F.year("file_date")
    # A trade month more than one month after the file's month is last year's (a December trade in January).
    trade_year = F.when(t_month > F.month("file_date") + 1, file_year - 1).otherwise(file_year)
    out = heads.select(
        *DOC, "title", "trade_date_raw", "flow_date_raw",
        F.regexp_extract("title", r"\(([^)]*)\)", 1).alias("units"),
        F.regexp_extract("national", r":\s*([-+]?[0-9.,]+)", 1).alias("national_raw"),
        safe_make_date(trade_year, t_month, t_day).alias("trade_date"),
        f_month.alias("f_month"), f_day.alias("f_day"))
    return out.select(
        *DOC, F.when(F.col("title").isNotNull(), F.col("units")).alias("units"),
        clean_number(F.when(F.col("national_raw") != "", F.col("national_raw"))).alias("national_price"),
        "trade_date_raw", "flow_date_raw", "trade_date",
        nearest_year_date(F.col("f_month"), F.col("f_day"), F.col("trade_date")).alias("flow_date_parsed"),
        bd_offset("trade_date", 1).alias("flow_date"))


def hub_rows(rows: DataFrame) -> DataFrame:
    """Typed hub quotes: data rows after the first region heading, seven cells, no average rows."""
    w = Window.partitionBy("doc_id").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    region_text = F.when(F.col("row_class") == "UNDERLINE", F.rtrim(F.get(F.col("cells"), 0)["text"]))
    names = F.when(F.col("row_class") == "COLUMNHEAD", F.transform("cells", lambda c: F.trim(c["text"])))
    filled = (rows.withColumn("region", F.last(region_text, ignorenulls=True).over(w))
              .withColumn("names", F.last(names, ignorenulls=True).over(w))
              .withColumn("underlines", F.count(region_text).over(w)))
    is_data = (F.size("cells") > 0) & F.forall("cells", lambda c: c["cls"].isin(*DATA_CLASSES))
    data = filled.filter(is_data & (F.col("underlines") > 0) & (F.size("cells") == DATA_WIDTH)
                         & ~F.exists("cells", lambda c: F.coalesce(c["text"].contains("average"), F.lit(False))))
    vol_idx = F.array_position(F.col("names"), F.lit("Vol.")).cast("int") - 1
    order = Window.partitionBy("doc_id").orderBy("row")
    return data.select(
        *DOC, F.row_number().over(order).cast("int").alias("pos"), "region",
        F.rtrim(F.get(F.col("cells"), 0)["text"]).alias("hub_id"),
        F.rtrim(F.col("cells")[1]["text"]).alias("hub"),
        clean_number(F.col("cells")[2]["text"]).alias("midpoint"),
        clean_number(F.get(F.col("cells"), vol_idx)["text"]).alias("volume"))


def gas_spot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per hub quote of every gas spot report."""
    return hub_rows(table_rows(gas_reports(market_docs(spark, folder))))


def gas_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header of every gas spot report across both layouts."""
    return report_headers(table_rows(gas_reports(market_docs(spark, folder)))).drop("doc_id")


def header_alerts(headers: DataFrame) -> DataFrame:
    """One row per report and failed header check; reports still load."""
    checks = F.array(
        F.when(F.col("flow_date_parsed").isNull() | F.col("flow_date").isNull()
               | (F.col("flow_date_parsed") != F.col("flow_date")), F.lit("flow_date")),
        F.when(F.col("trade_date").isNull() | (F.col("trade_date") > F.col("file_date")), F.lit("trade_date")),
        F.when(F.col("national_price").isNull(), F.lit("national_price")))
    return (headers.select("source", "file_date", F.explode(checks).alias("check"))
            .filter(F.col("check").isNotNull()))


def gas_header_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality alerts where a report's parsed header disagrees with its raw text."""
    return header_alerts(report_headers(table_rows(gas_reports(market_docs(spark, folder)))))


def hub_changes(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Hubs added or removed between a report and the report of the business day before."""
    hubs = quotes.select("source", "file_date", F.trim("hub").alias("hub")).filter(F.col("hub").isNotNull()).distinct()
    files = reports.select("source", "file_date").distinct()
    pairs = (files.withColumn("prior", bd_offset("file_date", -1))
             .join(files.select("source", F.col("file_date").alias("prior")), ["source", "prior"]))
    now = pairs.join(hubs, ["source", "file_date"]).select("source", "file_date", "hub", F.lit(1).alias("now"))
    before = (pairs.join(hubs.select("source", F.col("file_date").alias("prior"), "hub"), ["source", "prior"])
              .select("source", "file_date", "hub", F.lit(1).alias("before")))
    both = now.join(before, ["source", "file_date", "hub"], "full")
    return (both.filter(F.col("now").isNull() | F.col("before").isNull())
            .select("source", "file_date", "hub",
                    F.when(F.col("now").isNotNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def gas_hub_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on hubs that appear or disappear between consecutive business-day reports."""
    reports = gas_reports(market_docs(spark, folder))
    return hub_changes(reports, hub_rows(table_rows(reports)))


def national_rows(headers: DataFrame, quotes: DataFrame) -> DataFrame:
    """One national row per report: summed hub volume (blanks as 0) and the published national price."""
    vol = (quotes.groupBy("doc_id").agg(F.sum(F.coalesce("volume", F.lit(0).cast(PRICE))).alias("volume")))
    return (headers.join(vol, "doc_id", "left")
            .select("doc_id", "source", "file_date", F.lit(NATIONAL_HUB).alias("hub"),
                    F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("hub_id"),
                    F.col("national_price").alias("midpoint"),
                    F.coalesce("volume", F.lit(0)).cast(PRICE).alias("volume")))


def gas_national_rows(spark: SparkSession, folder: str) -> DataFrame:
    """National row of every gas spot report."""
    rows = table_rows(gas_reports(market_docs(spark, folder)))
    return national_rows(report_headers(rows), hub_rows(rows)).drop("doc_id")


def weekend_copies(df: DataFrame, day_col: str) -> DataFrame:
    """Rows of a Monday ``day_col`` repeated for the Saturday and Sunday before it, as ``flow_start_date``."""
    days = F.when(weekday(day_col) == 0, F.sequence(F.date_sub(F.col(day_col), 2), F.col(day_col))) \
        .otherwise(F.array(F.col(day_col)))
    return df.withColumn("flow_start_date", F.explode(days))


def gas_weekend_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Hub and national rows with Monday flows copied to the preceding weekend."""
    rows = table_rows(gas_reports(market_docs(spark, folder)))
    headers = report_headers(rows)
    quotes = hub_rows(rows).select("doc_id", "source", "file_date", "hub", "midpoint", "volume")
    allrows = quotes.unionByName(national_rows(headers, hub_rows(rows))
                                 .select("doc_id", "source", "file_date", "hub", "midpoint", "volume"))
    flows = allrows.join(headers.select("doc_id", "flow_date"), "doc_id")
    return weekend_copies(flows, "flow_date").select("source", "file_date", "hub", "flow_start_date",
                                                      "midpoint", "volume")


def flow_slots(headers: DataFrame) -> DataFrame:
    """Flow slot of every report and whether the slot is a holiday (the next slot repeats its flow date)."""
    # A report without a readable flow date repeats no other report and gets no slot.
    unread = F.when(F.col("flow_date").isNull(), F.col("doc_id"))
    w = Window.partitionBy("source", "flow_date", unread).orderBy("file_date")
    slotted = headers.select("doc_id", "source", "file_date", "trade_date", "flow_date") \
        .withColumn("slot_date", F.when(F.row_number().over(w) == 1, F.col("flow_date"))
                    .otherwise(bd_offset("file_date", 1)))
    # One report per slot is the rule; should two share a slot, the earlier file speaks for it.
    nxt = (slotted.groupBy("source", F.col("slot_date").alias("next_slot"))
           .agg(F.min_by("flow_date", "file_date").alias("next_flow")))
    out = (slotted.withColumn("next_slot", bd_offset("slot_date", 1))
           .join(nxt, ["source", "next_slot"], "left"))
    holiday = F.when(F.col("next_flow").isNotNull(), F.col("next_flow") != F.col("next_slot"))
    return out.select("doc_id", "source", "file_date", "trade_date", "flow_date", "slot_date",
                      holiday.alias("holiday"))


def gas_flow_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Flow slot and holiday flag of every gas spot report."""
    headers = report_headers(table_rows(gas_reports(market_docs(spark, folder))))
    return flow_slots(headers).select("source", "file_date", "flow_date", "slot_date", "holiday")


def monthly_hub_index(headers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Monthly mean midpoint, total volume and priced days per hub, repeats excluded."""
    fresh = headers.filter(F.col("file_date") == F.col("trade_date")).select("doc_id", "flow_date")
    q = quotes.join(fresh, "doc_id")
    return (q.groupBy("source", "hub_id", F.trunc("flow_date", "month").alias("flow_month"))
            .agg(F.avg(F.col("midpoint").cast("double")).alias("avg_midpoint"),
                 F.sum("volume").cast(PRICE).alias("total_volume"),
                 F.count_distinct(F.when(F.col("midpoint").isNotNull(), F.col("flow_date"))).alias("days")))


def gas_monthly_hub_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly hub index over the flow days of fresh gas spot reports."""
    rows = table_rows(gas_reports(market_docs(spark, folder)))
    return monthly_hub_index(report_headers(rows), hub_rows(rows))


def report_dates(docs: DataFrame) -> DataFrame:
    """Trade and flow date of every gas spot capture."""
    caps = docs.filter(F.col("feed") == "gas_spot_html").select(*DOC, "content")
    return report_headers(table_rows(caps)).select("doc_id", "trade_date", "flow_date")


def loaded_slots(headers: DataFrame) -> DataFrame:
    """The slots that load: all but a source's newest one, unless it is known whether that is a holiday."""
    newest = F.max("slot_date").over(Window.partitionBy("source"))
    return (flow_slots(headers).withColumn("newest", newest)
            .filter(F.col("holiday").isNotNull() | (F.col("slot_date") < F.col("newest"))).drop("newest"))


def gas_daily(docs: DataFrame, slots: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """The gas daily table: hub and national rows under their slot date, weekend copies included.

    Report Date and Flow Start Date carry the slot date, so a holiday repeat
    loads under the next business day.  A source's newest slot is pending and
    gives no rows until the next report tells whether it is a holiday; an
    earlier slot whose next report never came loads with ``holiday`` null.
    A slot depends on a source's other reports, so ``slots`` (as from
    :func:`loaded_slots`) must be given where ``docs`` holds only some of them.
    ``rows`` are the decoded :func:`table_rows`, where the caller has them already.
    """
    rows = table_rows(gas_reports(docs)) if rows is None else rows
    headers = report_headers(rows)
    quotes = hub_rows(rows)
    slots = loaded_slots(headers) if slots is None else slots
    cols = ["doc_id", "hub", "volume", "midpoint", "region", "hub_id"]
    allrows = quotes.select(*cols).unionByName(national_rows(headers, quotes).select(*cols))
    loaded = allrows.join(slots.select("doc_id", "source", "file_date", "trade_date", "slot_date", "holiday"),
                          "doc_id")
    return weekend_copies(loaded, "slot_date").select(
        "source", F.col("slot_date").alias("report_date"), F.col("trade_date").alias("transaction_date"),
        "flow_start_date", "hub", "volume", "midpoint", "region", "hub_id", "holiday", "file_date")


def gas_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gas daily spot table (stored by report date)."""
    return gas_daily(market_docs(spark, folder))
