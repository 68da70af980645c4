"""Monthly reports: futures settlements and basis prices, exported as ordered files with header cells.

The futures report lists one month of sale date, delivery date and settlement
(3 places) in ascending order.  The basis report reads the exchange
settlements table, keeps commodities whose name starts with one of the basis
prefixes, averages duplicate prices and turns each commodity into a column
``Settle Price <commodity>``, newest sale first.  Each (report, source, month)
becomes one file: a few header cells, a blank line, then the body as CSV.
"""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enermart.plans.exchange import exchange_settlements
from enermart.plans.futures import gas_futures
from enermart.sources.tables import market_docs

BASIS_PREFIXES = ("SCB", "PGE", "SCL")
REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("month", T.DateType()), T.StructField("file_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("content", T.StringType()),
])
TITLES = {"futures": "Gas Futures Settlements", "basis": "Basis Settle Prices"}


def futures_report_rows(table: DataFrame) -> DataFrame:
    """Every month of the futures table: settlement to 3 places, ranked within source and month."""
    month = F.trunc("sale_date", "month")
    w = Window.partitionBy("source", "month").orderBy("sale_date", "delivery_date")
    return (table.withColumn("month", month)
            .select("source", "month", "sale_date", "delivery_date",
                    F.round("settlement", 3).cast("decimal(18,3)").alias("settlement"))
            .withColumn("rank", F.row_number().over(w)))


def basis_report_rows(settlements: DataFrame, prefixes=BASIS_PREFIXES) -> DataFrame:
    """Basis prices by sale date and contract month, one mean column per commodity."""
    keep = F.lit(False)
    for p in prefixes:
        keep = keep | F.col("commodity").startswith(p)
    rows = settlements.filter(keep).withColumn("month", F.trunc("sale_date", "month"))
    wide = (rows.groupBy("source", "month", "sale_date", "contract_month")
            .pivot("commodity").agg(F.round(F.avg("settle_price"), 3)))
    renamed = [F.col(f"`{c}`").alias(f"Settle Price {c}") for c in wide.columns
               if c not in ("source", "month", "sale_date", "contract_month")]
    return wide.select("source", "month", "sale_date", "contract_month", *renamed)


def _render(report: str):
    def render(pdf: pd.DataFrame) -> pd.DataFrame:
        source, month = pdf["source"].iloc[0], pdf["month"].iloc[0]
        body = pdf.drop(columns=["source", "month"])
        if report == "futures":
            body = body.sort_values("rank").drop(columns=["rank"])
        else:
            body = body.sort_values(["sale_date", "contract_month"], ascending=False).dropna(axis=1, how="all")
        for col in ("sale_date", "delivery_date", "contract_month"):
            if col in body.columns:
                body[col] = pd.to_datetime(body[col]).dt.strftime("%m/%d/%Y")
        label = pd.Timestamp(month).strftime("%B %Y")
        out = io.StringIO()
        out.write(f"Report,{TITLES[report]}\nSource,{source}\nMonth,{label}\n\n")
        body.to_csv(out, index=False)
        name = f"{TITLES[report]} {pd.Timestamp(month).strftime('%Y-%m')}.csv"
        return pd.DataFrame({"report": [report], "source": [source], "month": [month], "file_name": [name],
                             "rows": [len(body)], "content": [out.getvalue()]})
    return render


def render_reports(futures_rows: DataFrame, basis_rows: DataFrame) -> DataFrame:
    """One file per report, source and month (each group is one month of one source)."""
    fut = futures_rows.groupBy("source", "month").applyInPandas(_render("futures"), REPORT_SCHEMA)
    bas = basis_rows.groupBy("source", "month").applyInPandas(_render("basis"), REPORT_SCHEMA)
    return fut.unionByName(bas)


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly futures and basis report files of every month in the data."""
    docs = market_docs(spark, folder)
    return render_reports(futures_report_rows(gas_futures(docs)), basis_report_rows(exchange_settlements(docs)))


def store_reports(reports: DataFrame, root: str) -> None:
    """Write each report file's text under ``root/report=../source=../month=..``."""
    (reports.select("report", "source", "month", "content").repartition("report", "source", "month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("report", "source", "month").text(root))
