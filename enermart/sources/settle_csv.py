"""Decoder for exchange settlement files (CSV), run JVM-side with ``from_csv``.

Columns are located by header name, so files with extra or reordered columns
decode the same way.  Lines end in CRLF and descriptions are quoted because
they contain commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enermart.functions.dates import safe_make_date
from enermart.operators.latest import latest_per_key
from enermart.sources.tables import spread_by

# Commas outside double quotes separate cells (Java regular expression).
_CELL_SEPARATOR = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def csv_cells(line: Column) -> Column:
    """Array of the cells of one CSV line, surrounding quotes removed and doubled quotes undone."""
    raw = F.split(line, _CELL_SEPARATOR)
    bare = lambda c: F.replace(F.regexp_replace(c, r'^\s*"|"\s*$', ""), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda c: F.when(F.contains(c, F.lit('"')), bare(c)).otherwise(c))


def cell(cells: Column, header: Column, name: str) -> Column:
    """The cell under header ``name``, NULL when the file has no such column."""
    return F.get(cells, F.array_position(header, F.lit(name)).cast("int") - 1)


def settle_files(docs: DataFrame, feed: str = "settle_csv") -> DataFrame:
    """One capture per source and file date of the feed: the earliest."""
    caps = docs.filter(F.col("feed") == feed).select("source", "file_date", "doc_id", "captured_at", "content")
    return latest_per_key(spread_by(caps, "source", "file_date"), ["source", "file_date"], ["captured_at", "doc_id"], earliest=True)


def settle_lines(files: DataFrame) -> DataFrame:
    """One row per data line of every file: its cells, the file's header names and the line's trade date.

    Each file is split into lines and its header into names exactly once; the names reach every
    data line through a window over (source, file_date) rather than by
    re-reading the file per line.  The rows are already partitioned by those
    keys after the capture pick, so the windows add no shuffle.  ``same_day``
    and ``lines`` are per-file counts of the data lines.
    """
    per_file = Window.partitionBy("source", "file_date")
    exploded = files.select("source", "file_date",
                            F.posexplode(F.split(F.col("content").cast("string"), r"\r?\n")).alias("pos", "line"))
    names = F.transform(csv_cells(F.col("line")), lambda c: F.upper(F.trim(c)))
    headed = exploded.withColumn("header", F.first(F.when(F.col("pos") == 0, names), ignorenulls=True).over(per_file))
    body = (headed.filter((F.col("pos") > 0) & (F.trim("line") != ""))
            .withColumn("cells", csv_cells(F.col("line"))))
    trade = F.try_to_date(F.trim(cell(F.col("cells"), F.col("header"), "TRADEDATE")), "M/d/yyyy")
    return (body.withColumn("trade_date", trade)
            .withColumn("same_day", F.count_if(F.coalesce(F.col("trade_date") == F.col("file_date"), F.lit(False)))
                        .over(per_file))
            .withColumn("lines", F.count(F.lit(1)).over(per_file)))


def _status(same, n) -> Column:
    """``fresh`` when every row has the file's own trade date, ``repeat`` when none has, else ``mixed``."""
    return F.when(same == n, F.lit("fresh")).when(same == 0, F.lit("repeat")).otherwise(F.lit("mixed"))


def file_status(files: DataFrame) -> DataFrame:
    """Per file: data rows, trade-date range and status."""
    agg = (settle_lines(files).groupBy("source", "file_date")
           .agg(F.count(F.lit(1)).alias("rows"), F.min("trade_date").alias("min_trade_date"),
                F.max("trade_date").alias("max_trade_date"),
                F.count_if(F.coalesce(F.col("trade_date") == F.col("file_date"), F.lit(False))).alias("same")))
    # Files with a header but no data lines have no rows above; they are fresh and empty.
    empty = (files.select("source", "file_date")
             .join(agg.select("source", "file_date"), ["source", "file_date"], "left_anti")
             .select("source", "file_date", F.lit(0).cast("bigint").alias("rows"),
                     F.lit(None).cast("date").alias("min_trade_date"), F.lit(None).cast("date").alias("max_trade_date"),
                     F.lit(0).cast("bigint").alias("same")))
    out = agg.unionByName(empty)
    return out.select("source", "file_date", "rows", "min_trade_date", "max_trade_date",
                      _status(F.col("same"), F.col("rows")).alias("status"))


def settle_rows(files: DataFrame) -> DataFrame:
    """One typed row per data line: symbol, delivery month, description, settle and the file's status."""
    body = settle_lines(files)
    cells = F.col("cells")
    h = F.col("header")
    year = F.trim(cell(cells, h, "CONTRACT YEAR")).try_cast("int")
    month = F.trim(cell(cells, h, "CONTRACT MONTH")).try_cast("int")
    settle = F.trim(cell(cells, h, "SETTLE"))
    return body.select(
        "source", "file_date", _status(F.col("same_day"), F.col("lines")).alias("status"), "pos",
        F.trim(cell(cells, h, "PRODUCT SYMBOL")).alias("symbol"),
        F.when((month >= 1) & (month <= 12), safe_make_date(year, month, F.lit(1))).alias("futures_date"),
        cell(cells, h, "PRODUCT DESCRIPTION").alias("description"),
        F.when(settle != "", settle.try_cast("decimal(18,6)")).alias("settle"))
