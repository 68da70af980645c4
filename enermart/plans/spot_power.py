"""Power spot report jobs: the megawatt daily table and its monthly index.

A power spot report lists, for each region, every hub once per period.  Its
cells are not grouped into table rows: the n-th cell of each class ``ROW_1``
to ``ROW_8`` together form data row n (ID, product, then the measures named
by the column header).  The title ends ``delivery <Mon> <d> ($/MWh)``; the
year is the one nearest the file date, so a January delivery captured in
December lands in the new year.

Regions and periods are recovered from order alone.  A product's first
appearance in a report takes the first period label and later ones the
second; a new region block starts at the first new product after a repeated
one, and block n takes the n-th region label.  The latest capture of a
delivery date wins, as a later report for that day replaces the earlier one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enermart.functions.dates import month_index, nearest_year_date
from enermart.functions.text import clean_label, clean_number, normalize_missing, title_pieces
from enermart.sources.html import html_nodes
from enermart.sources.tables import market_docs, spread_by

DOC = ["doc_id", "source", "file_date", "captured_at"]
ROW_CLASSES = [f"ROW_{k}" for k in range(1, 9)]
# Output column -> header name of the measure, with its default position among ROW_3..ROW_8.
MEASURES = [("index", "Index"), ("change", "Change"), ("range", "Range"), ("deals", "Deals"),
            ("volume", "Volume"), ("avg_month", "Avg $/Mo")]


def power_nodes(docs: DataFrame) -> DataFrame:
    """Table cells and rows of every power report: position, enclosing row, tag, class and text.

    Labels and data rows both read these; only cells and rows are kept (with
    the class as a plain column), so each report is decoded once and the
    persisted rows stay small.
    """
    caps = docs.filter(F.col("feed") == "power_spot_html").select(*DOC, "content")
    nodes = html_nodes(spread_by(caps, "doc_id"), DOC, "content", partition_by="doc_id", persist=False)
    return (nodes.filter(F.col("tag").isin("td", "th", "tr"))
            .select(*DOC, "pos", "row_pos", "tag", F.col("attrs")["class"].alias("cls"), "text")
            .persist(StorageLevel.MEMORY_AND_DISK))


def report_labels(nodes: DataFrame) -> DataFrame:
    """Per report: title, delivery date, region labels, period labels and column names."""
    cls = F.col("cls")
    cells = nodes.filter(F.col("tag").isin("td", "th"))
    rows = nodes.filter(F.col("tag") == "tr").select("doc_id", F.col("pos").alias("row_pos"),
                                                     cls.alias("row_class"))
    tagged = cells.join(rows, ["doc_id", "row_pos"], "left")
    item = F.struct("pos", F.col("text"))
    labels = tagged.groupBy(*DOC).agg(
        F.min_by(F.when(cls == "TITLE_1", F.col("text")), F.when(cls == "TITLE_1", F.col("pos"))).alias("title"),
        F.sort_array(F.collect_list(F.when(cls == "COLUMNHEAD_2", item))).alias("regions"),
        F.sort_array(F.collect_list(F.when(F.col("row_class") == "UNDERLINE", item))).alias("periods"),
        F.sort_array(F.collect_list(F.when(F.col("row_class") == "COLUMNHEAD", item))).alias("names"))
    pattern = r"delivery\s+([A-Za-z]{3})[A-Za-z]*\.?\s+(\d{1,2})"
    month = month_index(F.regexp_extract("title", pattern, 1))
    day = F.regexp_extract("title", pattern, 2).try_cast("int")
    return labels.select(
        *DOC, "title",
        nearest_year_date(month, day, F.col("file_date")).alias("delivery_date"),
        F.transform(texts("regions"), clean_label).alias("regions"),
        F.transform(texts("periods"), lambda p: title_pieces(clean_label(p))).alias("periods"),
        F.transform(texts("names"), F.trim).alias("names"))


def delivery_dates(docs: DataFrame) -> DataFrame:
    """Delivery date of every power spot capture."""
    return report_labels(power_nodes(docs)).select("doc_id", "delivery_date")


def texts(items) -> F.Column:
    """Texts of an array of (pos, text) structs."""
    return F.transform(items, lambda x: x["text"])


def latest_reports(labels: DataFrame) -> DataFrame:
    """The latest capture per source and delivery date (ties: greatest doc_id)."""
    dated = labels.filter(F.col("delivery_date").isNotNull())
    w = Window.partitionBy("source", "delivery_date").orderBy(F.col("captured_at").desc(), F.col("doc_id").desc())
    return dated.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def zipped_rows(nodes: DataFrame) -> DataFrame:
    """Data rows: the n-th cell of each class ROW_1..ROW_8 forms row n."""
    cls = F.col("cls")
    cells = nodes.filter(F.col("tag").isin("td", "th") & cls.isin(*ROW_CLASSES))
    w = Window.partitionBy("doc_id", cls).orderBy("pos")
    numbered = cells.select("doc_id", "cls", "text", F.row_number().over(w).alias("n"))
    return numbered.groupBy("doc_id", "n").agg(
        *[F.max(F.when(F.col("cls") == c, F.col("text"))).alias(c) for c in ROW_CLASSES])


def megawatt_daily(docs: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """The megawatt daily table: one row per delivery day, region, period and hub.  ``nodes``: decoded reports, if at hand."""
    nodes = power_nodes(docs) if nodes is None else nodes
    labels = latest_reports(report_labels(nodes))
    rows = zipped_rows(nodes).join(labels.select("doc_id", "source", "delivery_date", "regions", "periods", "names"),
                                   "doc_id")
    by_product = Window.partitionBy("doc_id", "ROW_2").orderBy("n")
    in_order = Window.partitionBy("doc_id").orderBy("n")
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    seq = (rows.withColumn("occurrence", F.row_number().over(by_product))
           .withColumn("prev_occurrence", F.lag("occurrence").over(in_order)))
    boundary = F.coalesce(((F.col("occurrence") == 1) & (F.col("prev_occurrence") > 1)).cast("int"), F.lit(0))
    seq = seq.withColumn("block", F.sum(boundary).over(running))
    measures = []
    for i, (name, header) in enumerate(MEASURES):
        at = F.array_position(F.col("names"), F.lit(header)).cast("int")
        # Header position k (1-based) is class ROW_k; fall back to the usual order.
        source_cls = F.coalesce(F.when(at > 0, at), F.lit(i + 3))
        value = F.coalesce(*[F.when(source_cls == k, F.col(f"ROW_{k}")) for k in range(1, 9)])
        measures.append((clean_number(value) if name in ("index", "change") else normalize_missing(value))
                        .alias(name))
    return seq.select(
        "source", "delivery_date",
        F.get(F.col("regions"), F.col("block")).alias("region"),
        F.get(F.col("periods"), F.when(F.col("occurrence") == 1, 0).otherwise(1)).alias("period"),
        F.rtrim(F.col("ROW_2")).alias("hub"), F.rtrim(F.col("ROW_1")).alias("hub_id"),
        *measures)


def megawatt_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Megawatt daily power table (stored by delivery date)."""
    return megawatt_daily(market_docs(spark, folder))


def title_alerts(nodes: DataFrame) -> DataFrame:
    """Power reports whose title date cannot be parsed; they cannot be loaded."""
    return (report_labels(nodes).filter(F.col("delivery_date").isNull())
            .select("doc_id", "source", "file_date", "title"))


def monthly_power_index(table: DataFrame) -> DataFrame:
    """Monthly mean index per hub and period, with the number of priced delivery days."""
    return (table.groupBy("source", "region", "hub", "period",
                          F.trunc("delivery_date", "month").alias("delivery_month"))
            .agg(F.avg(F.col("index").cast("double")).alias("avg_index"),
                 F.count_distinct(F.when(F.col("index").isNotNull(), F.col("delivery_date"))).alias("days")))


def power_monthly_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-peak and off-peak index per power hub."""
    return monthly_power_index(megawatt_daily(market_docs(spark, folder)))
