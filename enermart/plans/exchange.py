"""Exchange settlement jobs from positioned PDF text: anchored rows and chunked rows.

Settlement reports (``ice_xml``) hold one symbol per file.  On every page each
fragment equal to the symbol anchors a row made of all fragments at the same
vertical position (``top``).  A well-formed row has 11 or 15 cells; one row of
another width withholds the whole document, which is then reported instead of
loaded.

Nodal exchange reports (``nodal_xml``) list contracts in rows of nine cells.
Font-2 fragments are grouped by ``top`` across all pages and cut into rows of
nine; a group whose size is not a multiple of nine is dropped and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enermart.functions.dates import contract_month
from enermart.functions.text import decimal_cell, integer_cell
from enermart.operators.latest import latest_per_key
from enermart.plans.captures import file_name, symbol_of
from enermart.sources.positioned_text import all_texts, fragments, pdf_pages
from enermart.sources.tables import market_docs, spread_by

# Widths of a well-formed anchored row: symbol, contract month, 0 or 4 extra
# cells, then the nine measures.
GOOD_WIDTHS = (11, 15)
ANCHORED_MEASURES = ["settle_price", "settle_change", "total_volume", "oi", "volume_change",
                     "efp", "efs", "block_volume", "spread_volume"]
NODAL_COLUMNS = ["contract_code", "expiry", "settlement_price", "price_change", "open_interest",
                 "oi_change", "total_volume", "efrp_volume", "block_volume"]
NODAL_ROW_CELLS = 9
DATA_FONT = "2"
DATE_FONT = "0"


def _captures(docs: DataFrame, feed: str, *keys: str) -> DataFrame:
    """Captures of one feed, spread by ``keys`` (default: the capture) for decoding."""
    caps = docs.filter(F.col("feed") == feed).select("doc_id", "source", "feed", "file_date", "path",
                                                       "captured_at", "content")
    return spread_by(caps, *(keys or ("doc_id",)))


def file_sale_date() -> F.Column:
    """Sale date of an ``<SYM>_<yyyy_MM_dd>.xml`` file name."""
    return F.try_to_timestamp(F.regexp_extract(file_name(), r"_(\d{4}_\d{2}_\d{2})", 1), F.lit("yyyy_MM_dd")).cast("date")


def ice_documents(caps: DataFrame) -> DataFrame:
    """Document-level fields of settlement PDFs: symbol, sale date, commodity title, pages."""
    pages = pdf_pages(F.col("content"))
    sym = symbol_of()
    docs = caps.select("doc_id", "source", "file_date", sym.alias("symbol"), file_sale_date().alias("sale_date"),
                       pages.alias("pages"))
    title = F.filter(all_texts(F.col("pages")),
                     lambda t: F.startswith(t["text"], F.concat(F.col("symbol"), F.lit("-")))
                     & (F.length(t["text"]) > F.length(F.col("symbol")) + 1))
    return docs.withColumn("commodity", F.get(title, 0)["text"])


def anchored_rows(documents: DataFrame) -> DataFrame:
    """Rows anchored on the symbol: all fragments sharing a page and ``top`` with an anchor, in order.

    Fragments are partitioned by document once, so the per-row grouping and
    the per-document verdict (``doc_bad``) need no further shuffle.
    """
    keep = ["doc_id", "source", "file_date", "symbol", "sale_date", "commodity"]
    frags = fragments(documents, keep).repartition("doc_id")
    groups = (frags.groupBy(*keep, "page", "top")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "text"))).alias("cells"),
                   F.count_if(F.col("text") == F.col("symbol")).alias("anchors")))
    rows = (groups.filter(F.col("anchors") > 0)
            .select(*keep, "page", "top", "anchors",
                    F.transform("cells", lambda c: c["text"]).alias("cells"),
                    F.size("cells").alias("width")))
    bad = (~F.col("width").isin(*GOOD_WIDTHS)).cast("int")
    return rows.withColumn("doc_bad", F.max(bad).over(Window.partitionBy("doc_id")) > 0)


def bad_documents(rows: DataFrame) -> DataFrame:
    """Documents with at least one anchored row of a width other than 11 or 15."""
    bad = ~F.col("width").isin(*GOOD_WIDTHS)
    return (rows.filter(bad)
            .groupBy("doc_id", "source", "file_date", "symbol")
            .agg(F.sum("anchors").cast("bigint").alias("bad_rows"),
                 F.array_sort(F.collect_set(F.col("width").cast("int"))).alias("widths")))


def exchange_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every settlement PDF capture withheld for a malformed anchored row."""
    docs = ice_documents(_captures(market_docs(spark, folder), "ice_xml"))
    return bad_documents(anchored_rows(docs))


def _kept(docs: DataFrame, feed: str, *keys: str) -> DataFrame:
    """``doc_id`` of the earliest capture for each of ``keys``, picked without content."""
    caps = docs.filter(F.col("feed") == feed).select(*keys, "captured_at", "doc_id")
    return latest_per_key(caps, keys, ["captured_at", "doc_id"], earliest=True).select("doc_id")


def exchange_settlements(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Exchange settlements table from the one kept capture of each path, malformed documents withheld.

    ``rows`` are the :func:`anchored_rows` of all captures, where the caller has them already.
    """
    if rows is None:
        caps = latest_per_key(_captures(docs, "ice_xml", "path"), ["path"], ["captured_at", "doc_id"], earliest=True)
        rows = anchored_rows(ice_documents(caps))
    else:
        rows = rows.join(_kept(docs, "ice_xml", "path"), "doc_id", "left_semi")
    good = rows.filter(~F.col("doc_bad"))
    kept = F.concat(F.slice("cells", 1, 2), F.slice("cells", -9, 9))
    out = good.withColumn("kept", kept)
    measures = []
    for i, name in enumerate(ANCHORED_MEASURES):
        value = F.col("kept")[2 + i]
        measures.append((decimal_cell(value) if i < 2 else integer_cell(value)).alias(name))
    return out.select("commodity", "sale_date", contract_month(F.col("kept")[1]).alias("contract_month"),
                      *measures, "source")


def exchange_settlements_load(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange settlements table (stored by sale date)."""
    return exchange_settlements(market_docs(spark, folder))


def nodal_groups(caps: DataFrame) -> DataFrame:
    """Font-2 fragments grouped by ``top`` across all pages, in document order, with the sale date."""
    pages = pdf_pages(F.col("content"))
    docs = caps.select("doc_id", "source", "file_date", pages.alias("pages"))
    dated = F.filter(all_texts(F.col("pages")), lambda t: t["font"] == DATE_FONT)
    docs = docs.withColumn("sale_date", F.try_to_date(F.get(dated, F.size(dated) - 1)["text"], "dd-MMM-yy"))
    keep = ["doc_id", "source", "file_date", "sale_date"]
    frags = fragments(docs, keep).filter(F.col("font") == DATA_FONT)
    return (frags.groupBy(*keep, "top")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "text"))).alias("cells"))
            .select(*keep, "top", F.transform("cells", lambda c: c["text"]).alias("cells")))


def nodal_sale_dates(docs: DataFrame) -> DataFrame:
    """Sale date of every nodal capture that lists contracts."""
    return nodal_groups(_captures(docs, "nodal_xml")).select("doc_id", "sale_date").distinct()


def nodal_rejected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fragment groups of every nodal capture dropped because their size is not a multiple of nine."""
    groups = nodal_groups(_captures(market_docs(spark, folder), "nodal_xml"))
    n = F.size("cells").cast("bigint")
    return (groups.filter(n % NODAL_ROW_CELLS != 0)
            .select("doc_id", "top", n.alias("cells"),
                    F.ceil(n / NODAL_ROW_CELLS).cast("bigint").alias("rows_lost")))


def first_of_sale_date(sale_date: str) -> F.Column:
    """Whether a row comes from the earliest file of its source and sale date.

    A holiday repeat carries the sale date of the file that it repeats.  Files without a
    readable sale date repeat nothing.
    """
    same = Window.partitionBy("source", sale_date)
    return F.col(sale_date).isNull() | (F.col("file_date") == F.min("file_date").over(same))


def nodal_futures(docs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Nodal exchange futures table from one capture per source and file date, holiday repeats left out.

    ``groups`` are the :func:`nodal_groups` of all captures, where the caller has them already.
    """
    if groups is None:
        caps = latest_per_key(_captures(docs, "nodal_xml", "source", "file_date"), ["source", "file_date"], ["captured_at", "doc_id"],
                              earliest=True)
        groups = nodal_groups(caps)
    else:
        groups = groups.join(_kept(docs, "nodal_xml", "source", "file_date"), "doc_id", "left_semi")
    n = F.size("cells")
    groups = groups.withColumn("first", first_of_sale_date("sale_date")).filter("first")
    whole = groups.filter((n > 0) & (n % NODAL_ROW_CELLS == 0))
    rows = whole.select("source", "sale_date", "cells",
                        F.explode(F.sequence(F.lit(0), (n / NODAL_ROW_CELLS).cast("int") - 1)).alias("k"))
    row = F.slice("cells", F.col("k") * NODAL_ROW_CELLS + 1, NODAL_ROW_CELLS)
    typed = rows.select("source", "sale_date", row.alias("r")).select(
        "source", "sale_date",
        F.col("r")[0].alias("contract_code"),
        F.try_to_date(F.col("r")[1], "M/d/yyyy").alias("expiry"),
        decimal_cell(F.col("r")[2]).alias("settlement_price"),
        decimal_cell(F.col("r")[3]).alias("price_change"),
        *[integer_cell(F.col("r")[i]).alias(NODAL_COLUMNS[i]) for i in range(4, 9)])
    w = Window.partitionBy("source", "sale_date").orderBy("contract_code", "expiry")
    return typed.withColumn("rank", F.row_number().over(w).cast("bigint"))


def nodal_futures_load(spark: SparkSession, folder: str) -> DataFrame:
    """Nodal exchange futures table (stored by sale date)."""
    return nodal_futures(market_docs(spark, folder))


# --- reference SQL (DuckDB) used by the tests ------------------------------------
# The reference SQL reads the XML with regular expressions, independently of the
# XML parser used by the jobs.

_FRAGMENTS_SQL = """
pages AS (
  SELECT doc_id, source, file_date, path, captured_at, unnest(string_split(decode(content), '<page ')[2:]) AS pg,
         generate_subscripts(string_split(decode(content), '<page ')[2:], 1) AS page_idx
  FROM market_docs WHERE feed = '{feed}'),
texts AS (
  SELECT doc_id, source, file_date, path, captured_at, page_idx,
         unnest(regexp_extract_all(pg, '<text[^>]*>.*?</text>')) AS el,
         generate_subscripts(regexp_extract_all(pg, '<text[^>]*>.*?</text>'), 1) AS t_idx
  FROM pages),
frags AS (
  SELECT doc_id, source, file_date, path, captured_at, page_idx, page_idx * 1000000 + t_idx AS pos,
         CAST(regexp_extract(el, 'top="(-?\\d+)"', 1) AS INTEGER) AS top,
         regexp_extract(el, 'font="([^"]*)"', 1) AS font,
         trim(replace(replace(replace(replace(replace(regexp_replace(
           regexp_extract(el, '<text[^>]*>(.*?)</text>', 1), '<[^>]+>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')) AS text
  FROM texts)
"""

EXCHANGE_QUARANTINE_SQL = "WITH " + _FRAGMENTS_SQL.format(feed="ice_xml") + """
, doc AS (SELECT DISTINCT doc_id, source, file_date,
                 split_part(split_part(path, '/', -1), '_', 1) AS symbol FROM frags),
grp AS (
  SELECT f.doc_id, d.source, d.file_date, d.symbol, f.page_idx, f.top, count(*) AS width,
         count(*) FILTER (WHERE f.text = d.symbol) AS anchors
  FROM frags f JOIN doc d USING (doc_id) GROUP BY ALL)
SELECT doc_id, source, file_date, symbol, CAST(sum(anchors) AS BIGINT) AS bad_rows,
       list_sort(list_distinct(list(CAST(width AS INTEGER)))) AS widths
FROM grp WHERE anchors > 0 AND width NOT IN (11, 15) GROUP BY ALL
"""

NODAL_REJECTED_GROUPS_SQL = "WITH " + _FRAGMENTS_SQL.format(feed="nodal_xml") + """
SELECT doc_id, top, count(*) AS cells, CAST(ceil(count(*) / 9) AS BIGINT) AS rows_lost
FROM frags WHERE font = '2' GROUP BY doc_id, top HAVING count(*) % 9 <> 0
"""
