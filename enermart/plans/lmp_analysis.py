"""What day-ahead prices say about nodes and days: forecasts, basis to the hubs, price versions, storage value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enermart.plans.lmp import PRICE_KEY, TRADING_HUBS, current_prices, lmp_day_ahead_load
from enermart.sources.tables import lmp_rows, spread_by

DAY = 24 * 3600
#: Days with prices that a node needs before its first forecast.
FIRST_DAYS = 7
#: Share of yesterday's departure from the hour's usual price that is expected again, before anything is known.
PRIOR_SHARE = 0.5

#: A battery's size in MWh, and what is left of each MWh when it is sold.
CAPACITY, EFFICIENCY = 4, 0.85


def forecast_prices(prices: DataFrame) -> DataFrame:
    """Forecasts for rows of ``day``, ``node``, ``interval_start_gmt`` and ``price``, each from earlier days only.

    An hour's usual price is its mean over the seven days before.  The forecast departs from it by a
    share of what yesterday's price did.  That share is the least-squares fit over all earlier days
    of the node; it comes from running sums by day, so no day needs a fit of its own.  A node has one
    row an hour, which bounds its windows by the calendar.
    """
    hourly = spread_by(prices, "node").withColumn("y", F.col("price").cast("double")).withColumn("at", F.unix_seconds(F.col("interval_start_gmt").cast("timestamp")))
    same_hour = Window.partitionBy("node", F.col("at") % DAY).orderBy("at")
    known = (hourly.withColumn("usual", F.avg("y").over(same_hour.rangeBetween(-7 * DAY, -DAY)))
             .withColumn("yesterday", F.max("y").over(same_hour.rangeBetween(-DAY, -DAY))))
    known = known.withColumn("departed", F.coalesce(F.col("yesterday") - F.col("usual"), F.lit(0.0)))
    moved = F.col("departed") * (F.col("y") - F.col("usual"))
    squared = F.when(moved.isNotNull(), F.col("departed") * F.col("departed"))
    daily = known.groupBy("node", "day").agg(F.sum(moved).alias("moved"), F.sum(squared).alias("squared"), F.sum("y").alias("total"), F.count("y").alias("n"))
    before = Window.partitionBy("node").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("moved").over(before) / F.nullif(F.sum("squared").over(before), F.lit(0.0))
    learned = daily.select("node", "day", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(PRIOR_SHARE)))).alias("share"),
                           (F.sum("total").over(before) / F.nullif(F.sum("n").over(before), F.lit(0))).alias("mean"),
                           F.count_if(F.col("n") > 0).over(before).alias("days"))
    forecast = F.coalesce(F.col("usual") + F.col("share") * F.col("departed"), "mean")
    return known.join(learned, ["node", "day"]).where(F.col("days") >= FIRST_DAYS).select("day", "node", "interval_start_gmt", "price", forecast.alias("forecast"))


def hub_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of every hourly day-ahead price at the trading hubs."""
    return forecast_prices(lmp_day_ahead_load(spark, folder).where("lmp_type = 'LMP'"))


def node_basis(rows: DataFrame) -> DataFrame:
    """Monthly mean gap between each node and each trading hub, with its congestion and loss parts.

    The rows are partitioned by interval once.  Versions, price types and the hubs' prices are all
    resolved within that partitioning, so a node meets both hubs without another shuffle.
    """
    parts = {"LMP": "price", "MCC": "congestion", "MCL": "loss"}
    picked = rows.where((F.col("market_run_id") == "DAM") & F.col("lmp_type").isin(*parts))
    current = current_prices(picked, cluster_by=["interval_start_gmt"])
    wide = current.groupBy("interval_start_gmt", "node").agg(
        F.max("opr_date").alias("opr_date"), *[F.max(F.when(F.col("lmp_type") == t, F.col("mw"))).alias(name) for t, name in parts.items()])
    whole = wide.dropna(subset=list(parts.values()))
    here = Window.partitionBy("interval_start_gmt")
    at_hub = [F.max(F.when(F.col("node") == hub, F.struct(F.lit(hub).alias("hub"), *[F.col(p).alias(f"hub_{p}") for p in parts.values()]))).over(here) for hub in TRADING_HUBS]
    met = whole.select("*", F.array(*at_hub).alias("hubs")).select("node", F.trunc("opr_date", "month").alias("month"), *parts.values(), F.inline("hubs"))
    gaps = [F.avg(F.col(p) - F.col(f"hub_{p}")).alias(f"{p}_gap") for p in parts.values()]
    return met.where("node != hub").groupBy("node", "hub", "month").agg(F.count(F.lit(1)).alias("hours"), *gaps)


def lmp_node_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Price gap of every node to both trading hubs, by month."""
    return node_basis(lmp_rows(spark, folder))


def price_versions(rows: DataFrame) -> DataFrame:
    """Every version of every price, with the time in which it was the current one.

    A version begins when an archive changes the current value, and null is a value like any other.
    """
    at_once = rows.groupBy(*PRICE_KEY, "captured_at").agg(F.max_by(F.struct("mw"), "doc_id").alias("found"))
    over = Window.partitionBy(*PRICE_KEY).orderBy("captured_at")
    first = F.lag("found").over(over)
    begins = at_once.withColumn("new", first.isNull() | ~F.col("found.mw").eqNullSafe(first["mw"])).where("new")
    return begins.select(*PRICE_KEY, F.row_number().over(over).alias("version"), F.col("found.mw").alias("mw"),
                         F.col("captured_at").alias("valid_from"), F.lead("captured_at").over(over).alias("valid_to"))


def lmp_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of every price, and when."""
    return price_versions(lmp_rows(spark, folder))


def best_revenue(prices: F.Column) -> F.Column:
    """The most that a battery can earn from an array of hourly prices, beginning empty.

    Goes through the hours with the best revenue so far for each amount in store; each hour it
    buys 1 MWh, sells one or rests.
    """
    none = F.lit(float("-inf"))

    def hour(best: F.Column, price: F.Column) -> F.Column:
        after = []
        for stored in range(CAPACITY + 1):
            ways = [best[stored]]
            ways += [best[stored - 1] - price] if stored else []
            ways += [best[stored + 1] + EFFICIENCY * price] if stored < CAPACITY else []
            after.append(F.greatest(*ways))
        return F.array(*after)

    return F.aggregate(prices, F.array(F.lit(0.0), *[none] * CAPACITY), hour, F.array_max)


def storage_revenue(prices: DataFrame) -> DataFrame:
    """Priced hours and the greatest revenue by ``node`` and ``opr_date``; a group has the hours of one day."""
    hours = F.array_sort(F.collect_list(F.struct("interval_start_gmt", "mw")))["mw"]
    daily = prices.where("mw is not null").groupBy("node", "opr_date").agg(hours.alias("prices"))
    return daily.select("node", "opr_date", F.size("prices").cast("bigint").alias("priced_hours"), best_revenue(F.col("prices")).alias("revenue"))


def storage_value(spark: SparkSession, folder: str) -> DataFrame:
    """The most a battery could have earned at each node and day."""
    day_ahead = lmp_rows(spark, folder).where("market_run_id = 'DAM' and lmp_type = 'LMP'")
    return storage_revenue(current_prices(day_ahead))


# --- reference SQL (DuckDB) used by the tests ------------------------------------

LMP_NODE_BASIS_SQL = """
WITH cur AS (SELECT node, lmp_type, interval_start_gmt, arg_max(struct_pack(mw := mw, d := opr_date), struct_pack(c := captured_at, i := doc_id)) AS w
             FROM lmp_rows WHERE market_run_id = 'DAM' GROUP BY ALL),
wide AS (SELECT node, interval_start_gmt, max(w.d) AS d, max(w.mw) FILTER (lmp_type = 'LMP') AS p,
                max(w.mw) FILTER (lmp_type = 'MCC') AS c, max(w.mw) FILTER (lmp_type = 'MCL') AS l FROM cur GROUP BY ALL)
SELECT n.node, h.node AS hub, CAST(date_trunc('month', n.d) AS DATE) AS month, count(*) AS hours,
       avg(n.p - h.p) AS price_gap, avg(n.c - h.c) AS congestion_gap, avg(n.l - h.l) AS loss_gap
FROM wide n JOIN wide h ON n.interval_start_gmt = h.interval_start_gmt AND n.node <> h.node
WHERE h.node IN ('TH_NP15_GEN-APND', 'TH_SP15_GEN-APND') AND n.p + n.c + n.l + h.p + h.c + h.l IS NOT NULL
GROUP BY ALL
"""

LMP_PRICE_HISTORY_SQL = """
WITH one AS (SELECT node, market_run_id, lmp_type, interval_start_gmt, captured_at, max(struct_pack(i := doc_id, mw := mw)).mw AS mw
             FROM lmp_rows GROUP BY ALL),
seen AS (SELECT *, lag(mw) OVER k AS old, row_number() OVER k AS n FROM one
         WINDOW k AS (PARTITION BY node, market_run_id, lmp_type, interval_start_gmt ORDER BY captured_at))
SELECT node, market_run_id, lmp_type, interval_start_gmt, CAST(row_number() OVER k AS INTEGER) AS version, mw,
       captured_at AS valid_from, lead(captured_at) OVER k AS valid_to
FROM seen WHERE n = 1 OR mw IS DISTINCT FROM old
WINDOW k AS (PARTITION BY node, market_run_id, lmp_type, interval_start_gmt ORDER BY captured_at)
"""
