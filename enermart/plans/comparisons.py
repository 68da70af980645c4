"""Tables set against each other: futures and spot prices of gas, power and its fuel, benchmark and basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enermart.plans.exchange import exchange_settlements_load
from enermart.plans.futures import gas_futures_load
from enermart.plans.reports import BASIS_PREFIXES
from enermart.plans.spot_gas import NATIONAL_HUB, gas_daily_load
from enermart.plans.spot_power import megawatt_daily_load


def national_prices(gas_daily: DataFrame) -> DataFrame:
    """The national gas price of each source and flow day."""
    return gas_daily.where(F.col("hub") == NATIONAL_HUB).select("source", "flow_start_date", "midpoint")


def futures_errors(gas_futures: DataFrame, gas_daily: DataFrame) -> DataFrame:
    """How far settlements were from the later spot price, by source, delivery month and months ahead.

    A month's spot price is the mean of its national daily prices; ``spot_days`` shows months that aren't complete.
    """
    spot = (national_prices(gas_daily).groupBy("source", F.trunc("flow_start_date", "month").alias("delivery_date"))
            .agg(F.avg("midpoint").cast("double").alias("spot_price"), F.count("midpoint").alias("spot_days")).where("spot_days > 0"))
    sold = gas_futures.where(F.col("settlement").isNotNull() & (F.col("sale_date") < F.trunc("delivery_date", "month")))
    ahead = F.months_between(F.trunc("delivery_date", "month"), F.trunc("sale_date", "month")).cast("int")
    error = F.col("settlement").cast("double") - F.col("spot_price")
    return (sold.select("source", "delivery_date", ahead.alias("months_ahead"), "settlement").join(spot, ["source", "delivery_date"])
            .groupBy("source", "delivery_date", "months_ahead", "spot_price", "spot_days")
            .agg(F.count(F.lit(1)).alias("sale_days"), F.avg(F.col("settlement").cast("double")).alias("avg_settlement"),
                 F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("abs_error")))


def futures_vs_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and error of gas futures against the spot price of their delivery month."""
    return futures_errors(gas_futures_load(spark, folder), gas_daily_load(spark, folder))


def heat_rates(megawatt_daily: DataFrame, gas_daily: DataFrame) -> DataFrame:
    """Every power price divided by the national gas price of its source and day, in MMBtu per MWh."""
    gas = national_prices(gas_daily).select("source", F.col("flow_start_date").alias("delivery_date"), F.col("midpoint").alias("gas_price"))
    rate = F.col("index").cast("double") / F.nullif(F.col("gas_price").cast("double"), F.lit(0.0))
    return (megawatt_daily.join(gas, ["source", "delivery_date"], "left")
            .select("source", "delivery_date", "region", "period", "hub", "index", "gas_price", rate.alias("heat_rate")))


def market_heat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Market heat rate of each hub, day and period."""
    return heat_rates(megawatt_daily_load(spark, folder), gas_daily_load(spark, folder))


def delivered_prices(exchange_settlements: DataFrame, gas_futures: DataFrame) -> DataFrame:
    """Basis settlements with the benchmark of the same source, sale date and month, and their sum."""
    wanted = F.regexp_extract("commodity", f"^({'|'.join(BASIS_PREFIXES)})", 1) != ""
    basis = exchange_settlements.where(wanted).select("source", "commodity", "sale_date", "contract_month", F.col("settle_price").alias("basis"))
    benchmark = gas_futures.select("source", "sale_date", F.col("delivery_date").alias("contract_month"), F.col("settlement").alias("benchmark"))
    delivered = (F.col("benchmark") + F.col("basis")).cast("decimal(18,6)")
    return basis.join(benchmark, ["source", "sale_date", "contract_month"], "left").select(
        "source", "commodity", "sale_date", "contract_month", "basis", "benchmark", delivered.alias("delivered_price"))


def delivered_gas_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Forward price of gas delivered at each hub."""
    return delivered_prices(exchange_settlements_load(spark, folder), gas_futures_load(spark, folder))
