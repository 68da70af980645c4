"""Settlement CSV jobs: the freshness check, basis swaps, nodal gas prices and holiday inference.

The settlement file lists exchange-cleared gas contracts by symbol and
delivery month.  A file is fresh when every row carries the file's own trade
date; a holiday re-issue carries an earlier one and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.plans.futures import FUTURES_FILES_SQL, GAS_FUTURES_LOAD_SQL, gas_futures
from enermart.sources.futures_json import futures_files
from enermart.sources.settle_csv import file_status, settle_files, settle_rows
from enermart.sources.tables import market_docs

PRICE = "decimal(18,6)"
# Basis-swap products by exchange symbol, with their output columns.  The two
# fixed-price products (XQ, XN) are turned into spreads against the futures curve.
BASIS_PRODUCTS = [("XQ", "citygate"), ("XN", "socal"), ("NK", "sumas"), ("NJ", "san_juan"),
                  ("PM", "permian"), ("HB", "henry_hub"), ("NR", "west_rockies"), ("NW", "waha")]
FIXED_PRICE_SYMBOLS = ("XQ", "XN")
NODAL_PRODUCTS = [("XQ", "citygate_fixed"), ("XN", "socal_fixed")]


def settle_csv_status(docs: DataFrame) -> DataFrame:
    return file_status(settle_files(docs))


def settle_csv_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per settlement file: row count, trade-date range and fresh/repeat/mixed status."""
    return settle_csv_status(market_docs(spark, folder)).select(
        "source", "file_date", "rows", "min_trade_date", "max_trade_date", "status")


def _pivot(rows: DataFrame, products) -> DataFrame:
    keys = ["source", "file_date", "futures_date"]
    return rows.groupBy(*keys).agg(
        *[F.max(F.when(F.col("symbol") == sym, F.col("settle"))).alias(name) for sym, name in products])


def basis_swaps(docs: DataFrame) -> DataFrame:
    """Eight products per fresh file and futures-curve delivery month; XQ and XN become spreads."""
    symbols = [s for s, _ in BASIS_PRODUCTS]
    rows = (settle_rows(settle_files(docs))
            .filter((F.col("status") == "fresh") & F.col("symbol").isin(*symbols)))
    wide = _pivot(rows, BASIS_PRODUCTS)
    curve = gas_futures(docs).select("source", F.col("sale_date").alias("file_date"),
                                     F.col("delivery_date").alias("futures_date"), "settlement")
    names = [n for _, n in BASIS_PRODUCTS]
    on_curve = wide.join(curve, ["source", "file_date", "futures_date"])
    any_price = F.greatest(*[F.col(n).isNotNull() for n in names])
    spread = {n: (F.col(n) - F.col("settlement")).cast(PRICE) for s, n in BASIS_PRODUCTS if s in FIXED_PRICE_SYMBOLS}
    return on_curve.filter(any_price).select(
        "source", F.col("file_date").alias("sales_date"), "futures_date",
        *[spread.get(n, F.col(n)).alias(n) for n in names])


def basis_swaps_load(spark: SparkSession, folder: str) -> DataFrame:
    """Basis swaps table (stored by sales date)."""
    return basis_swaps(market_docs(spark, folder))


def nodal_gas_prices(docs: DataFrame) -> DataFrame:
    """Fixed-price PG&E Citygate and SoCal settlements side by side on the union of their months."""
    rows = (settle_rows(settle_files(docs))
            .filter((F.col("status") == "fresh") & F.col("symbol").isin(*[s for s, _ in NODAL_PRODUCTS])))
    return (_pivot(rows, NODAL_PRODUCTS)
            .select("source", F.col("file_date").alias("sales_date"), "futures_date",
                    *[n for _, n in NODAL_PRODUCTS]))


def nodal_gas_prices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Nodal gas prices table (stored by sales date)."""
    return nodal_gas_prices(market_docs(spark, folder))


def inferred_holidays(docs: DataFrame) -> DataFrame:
    """Business days on which both the futures and the settlement file repeat an earlier day."""
    fut = futures_files(docs).filter(F.col("status") == "repeat").select("source", "file_date")
    csv = settle_csv_status(docs).filter(F.col("status") == "repeat").select("source", "file_date")
    return fut.join(csv, ["source", "file_date"])


def holiday_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher holidays inferred from repeated futures and settlement files."""
    return inferred_holidays(market_docs(spark, folder))


# --- reference SQL (DuckDB) used by the tests ------------------------------------

_CSV_CTES = """
one AS (
  SELECT * FROM (SELECT source, file_date, decode(content) AS txt,
                        row_number() OVER (PARTITION BY source, file_date ORDER BY captured_at, doc_id) AS rn
                 FROM market_docs WHERE feed = 'settle_csv') t WHERE rn = 1),
split AS (SELECT source, file_date, string_split_regex(txt, '\\r?\\n') AS lines FROM one),
hdr AS (
  SELECT source, file_date,
         list_transform(regexp_extract_all(lines[1], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: upper(trim(trim(x, '"')))) AS header,
         list_filter(lines[2:], lambda l: trim(l) <> '') AS body
  FROM split),
cells AS (
  SELECT source, file_date, header, len(body) AS nrows,
         list_transform(regexp_extract_all(unnest(body), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: trim(x, '"')) AS c
  FROM hdr),
typed AS (
  SELECT source, file_date, nrows,
         trim(c[list_position(header, 'PRODUCT SYMBOL')]) AS symbol,
         make_date(CAST(trim(c[list_position(header, 'CONTRACT YEAR')]) AS INTEGER),
                   CAST(trim(c[list_position(header, 'CONTRACT MONTH')]) AS INTEGER), 1) AS futures_date,
         TRY_CAST(NULLIF(trim(c[list_position(header, 'SETTLE')]), '') AS DECIMAL(18,6)) AS settle,
         TRY_CAST(strptime(trim(c[list_position(header, 'TRADEDATE')]), '%m/%d/%Y') AS DATE) AS trade_date
  FROM cells),
csvfiles AS (
  SELECT source, file_date, count(*) AS rows, min(trade_date) AS min_trade_date,
         max(trade_date) AS max_trade_date,
         CASE WHEN count(*) FILTER (WHERE trade_date = file_date) = count(*) THEN 'fresh'
              WHEN count(*) FILTER (WHERE trade_date = file_date) = 0 THEN 'repeat' ELSE 'mixed' END AS status
  FROM typed GROUP BY ALL),
fresh AS (SELECT t.* FROM typed t JOIN csvfiles f USING (source, file_date) WHERE f.status = 'fresh')
"""

_CSV_SQL = "WITH " + _CSV_CTES

SETTLE_CSV_REPEATS_SQL = _CSV_SQL + """
SELECT source, file_date, rows, min_trade_date, max_trade_date, status FROM csvfiles
"""

NODAL_GAS_PRICES_LOAD_SQL = _CSV_SQL + """
SELECT source, file_date AS sales_date, futures_date,
       max(settle) FILTER (WHERE symbol = 'XQ') AS citygate_fixed,
       max(settle) FILTER (WHERE symbol = 'XN') AS socal_fixed
FROM fresh WHERE symbol IN ('XQ', 'XN') GROUP BY ALL
"""

HOLIDAY_INFERENCE_SQL = FUTURES_FILES_SQL + ", " + _CSV_CTES + """
SELECT s.source, s.file_date FROM status s JOIN csvfiles c USING (source, file_date)
WHERE s.status = 'repeat' AND c.status = 'repeat'
"""

BASIS_SWAPS_LOAD_SQL = GAS_FUTURES_LOAD_SQL.replace("SELECT r.source, p.report_date", """, curve AS (
SELECT r.source, p.report_date""", 1) + ")," + _CSV_CTES + """
, wide AS (
  SELECT source, file_date, futures_date,
         max(settle) FILTER (WHERE symbol = 'XQ') AS xq, max(settle) FILTER (WHERE symbol = 'XN') AS xn,
         max(settle) FILTER (WHERE symbol = 'NK') AS sumas, max(settle) FILTER (WHERE symbol = 'NJ') AS san_juan,
         max(settle) FILTER (WHERE symbol = 'PM') AS permian, max(settle) FILTER (WHERE symbol = 'HB') AS henry_hub,
         max(settle) FILTER (WHERE symbol = 'NR') AS west_rockies, max(settle) FILTER (WHERE symbol = 'NW') AS waha
  FROM fresh WHERE symbol IN ('XQ', 'XN', 'NK', 'NJ', 'PM', 'HB', 'NR', 'NW') GROUP BY ALL)
SELECT w.source, w.file_date AS sales_date, w.futures_date, w.xq - c.settlement AS citygate,
       w.xn - c.settlement AS socal, sumas, san_juan, permian, henry_hub, west_rockies, waha
FROM wide w JOIN curve c ON c.source = w.source AND c.sale_date = w.file_date AND c.delivery_date = w.futures_date
WHERE coalesce(xq, xn, sumas, san_juan, permian, henry_hub, west_rockies, waha) IS NOT NULL
"""
