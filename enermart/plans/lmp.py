"""Locational marginal price (LMP) jobs over the rows of downloaded price archives.

Archives are downloaded repeatedly: the same interval appears in many
archives, lines repeat inside a member and later downloads correct about one
price in twenty.  ``current_prices`` resolves all of that into one current
price per node, market, price type and interval; every other job starts from
it or from the raw rows when it audits the archives themselves.

Hourly day-ahead (``DAM``) and 15-minute real-time (``RTPD``) markets share
the table.  Per-node windows (rolling averages, runs of negative hours) run on
resolved rows, whose count per node is bounded by the calendar (hours or days
of history), not by how many archives were downloaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enermart.operators.latest import latest_per_key
from enermart.sources.tables import lmp_rows, spread_by, spread_evenly

NORTH_HUB = "TH_NP15_GEN-APND"
SOUTH_HUB = "TH_SP15_GEN-APND"
TRADING_HUBS = (NORTH_HUB, SOUTH_HUB)
PRICE_KEY = ["node", "market_run_id", "lmp_type", "interval_start_gmt"]
# The operating day of the day-ahead table starts at this hour, UTC, all year.
DAY_START_HOUR_UTC = 8
# Intervals per operating day: hourly day-ahead, 15-minute real-time.
EXPECTED_INTERVALS = {"DAM": 24, "RTPD": 96}
COMPONENTS = ("MCE", "MCC", "MCL", "MGHG")


def current_prices(rows: DataFrame, *, with_revisions: bool = False,
                   cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One current row per node, market, type and interval: latest capture wins (ties: greatest doc_id).

    Copies of a line inside one archive are identical: for the current row
    alone ``max_by`` keeps one of them; with ``revisions`` (the number of
    other archives that held the key) they are collapsed per archive first.
    """
    keep = PRICE_KEY + ["opr_date", "opr_hour", "opr_interval", "interval_end_gmt",
                        "mw", "doc_id", "captured_at"]
    if not cluster_by:
        rows = spread_by(rows.select(*keep), *PRICE_KEY)
    if not with_revisions:
        return latest_per_key(rows.select(*keep), PRICE_KEY, ["captured_at", "doc_id"], cluster_by=cluster_by)
    # Copies of a line inside one archive are identical, so they collapse per
    # archive first in a hash aggregate (fixed-width buffers only); the pick
    # of the latest archive and the count of the others then sort only one
    # row per key and archive.  Both aggregates reuse the price-key
    # partitioning of the spread rows.
    others = [c for c in keep if c not in PRICE_KEY]
    fixed = [c for c in others if c not in ("doc_id", "captured_at")]
    per_archive = (rows.groupBy(*PRICE_KEY, "doc_id")
                   .agg(F.max("captured_at").alias("captured_at"), *[F.first(c).alias(c) for c in fixed]))
    win = F.max_by(F.struct(*others), F.struct("captured_at", "doc_id"))
    out = per_archive.groupBy(*PRICE_KEY).agg(win.alias("_win"), (F.count(F.lit(1)) - 1).alias("revisions"))
    return out.select(*PRICE_KEY, *[F.col(f"_win.{c}").alias(c) for c in others], "revisions")


def operating_window_day(ts) -> F.Column:
    """Day D whose fixed window [D 08:00, D+1 08:00) UTC holds the timestamp."""
    return F.to_date(F.col(ts) - F.expr(f"INTERVAL {DAY_START_HOUR_UTC} HOURS"))


def _lmp(rows: DataFrame, market: str | None = None) -> DataFrame:
    out = rows.filter(F.col("lmp_type") == "LMP")
    if market:
        out = out.filter(F.col("market_run_id") == market)
    return out


# --- tables ------------------------------------------------------------------

def day_ahead_hub_prices(rows: DataFrame, hubs: Sequence[str] = TRADING_HUBS) -> DataFrame:
    """Day-ahead prices of the trading hubs, every price type, by fixed 08:00 UTC day."""
    picked = rows.filter((F.col("market_run_id") == "DAM") & F.col("node").isin(*hubs))
    cur = current_prices(picked)
    return cur.select(
        operating_window_day("interval_start_gmt").alias("day"),
        "node", "lmp_type", "interval_start_gmt", "interval_end_gmt", "opr_date", "opr_hour",
        F.col("mw").cast("decimal(18,6)").alias("price"))


def lmp_day_ahead_load(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead LMP table of the two trading hubs (stored by ``day``)."""
    return day_ahead_hub_prices(lmp_rows(spark, folder))


def lmp_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Current price per node, market, type and interval, with the number of superseded archives."""
    cur = current_prices(lmp_rows(spark, folder), with_revisions=True)
    return cur.select(*PRICE_KEY, "opr_date", "mw", "doc_id", "captured_at", "revisions")


# --- audits of the archives ----------------------------------------------------

def lmp_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that changed between archives of one interval: first and last value and distinct versions."""
    rows = lmp_rows(spark, folder).filter(F.col("mw").isNotNull())
    order = F.struct("captured_at", "doc_id")
    return (rows.groupBy(*PRICE_KEY)
            .agg(F.min_by("mw", order).alias("first_mw"),
                 F.max_by("mw", order).alias("last_mw"),
                 F.count_distinct("mw").alias("versions"))
            .filter(F.col("versions") >= 2))


def lmp_component_check(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals whose current LMP differs from the sum of its four components by more than 0.0001."""
    group = ["node", "market_run_id", "interval_start_gmt"]
    # Partitioning once by the interval key serves both the latest-version
    # aggregate and the pivot of the five price types.
    cur = current_prices(lmp_rows(spark, folder).filter(F.col("lmp_type").isin("LMP", *COMPONENTS)),
                         cluster_by=group)
    wide = cur.groupBy(*group).agg(
        *[F.max(F.when(F.col("lmp_type") == t, F.col("mw"))).alias(t) for t in ("LMP", *COMPONENTS)])
    total = sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0]))
    checked = wide.filter(F.col("LMP").isNotNull() & F.col("MCE").isNotNull() & F.col("MCC").isNotNull()
                          & F.col("MCL").isNotNull() & F.col("MGHG").isNotNull())
    return (checked.select(*group, F.col("LMP").alias("lmp"), total.alias("component_sum"))
            .withColumn("gap", F.col("lmp") - F.col("component_sum"))
            .filter(F.abs(F.col("gap")) > 0.0001))


def lmp_missing_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Operating days on which a node lacks expected LMP intervals (24 day-ahead, 96 real-time)."""
    rows = _lmp(lmp_rows(spark, folder))
    expected = F.create_map(*[x for k, v in EXPECTED_INTERVALS.items() for x in (F.lit(k), F.lit(v))])
    present = F.count_distinct(F.when(F.col("mw").isNotNull(), F.struct("opr_hour", "opr_interval")))
    out = (rows.groupBy("node", "market_run_id", "opr_date")
           .agg(present.alias("present"))
           .withColumn("expected", expected[F.col("market_run_id")].cast("bigint")))
    return (out.filter(F.col("expected").isNotNull() & (F.col("present") < F.col("expected")))
            .select("node", "market_run_id", "opr_date", "present",
                    (F.col("expected") - F.col("present")).alias("missing")))


def lmp_archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: members, rows, repeated lines and capture lag.

    Three small aggregation levels instead of one with two distinct counts:
    the first level collapses repeated lines, spread by archive, member and
    node, so neither a large archive nor a large table fills one task's memory.
    """
    rows = lmp_rows(spark, folder).select("doc_id", "member", "node", "interval_start_gmt", "opr_date", "captured_at")
    rows = spread_evenly(rows, "doc_id", "member", "node")
    lines = (rows.groupBy("doc_id", "member", "node", "interval_start_gmt")
             .agg(F.count(F.lit(1)).alias("n"), F.min("opr_date").alias("opr_date"),
                  F.max("captured_at").alias("captured_at")))
    per_member = (lines.groupBy("doc_id", "member")
                  .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"),
                       F.min("opr_date").alias("opr_date"), F.max("captured_at").alias("captured_at")))
    per_doc = (per_member.groupBy("doc_id")
               .agg(F.min("opr_date").alias("opr_date"), F.count(F.lit(1)).alias("members"),
                    F.sum("rows").alias("rows"), F.sum("distinct_lines").alias("distinct_lines"),
                    F.max("captured_at").alias("captured_at")))
    return per_doc.select(
        "doc_id", "opr_date", "members", "rows",
        (F.col("rows") - F.col("distinct_lines")).alias("duplicate_rows"),
        "captured_at",
        F.datediff(F.to_date("captured_at"), F.col("opr_date")).alias("lag_days"))


def lmp_distinct_nodes_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct priced nodes per operating day and market (HyperLogLog++, 2% target error)."""
    rows = lmp_rows(spark, folder).filter(F.col("mw").isNotNull())
    return (rows.groupBy("opr_date", "market_run_id")
            .agg(F.approx_count_distinct("node", rsd=0.02).alias("nodes")))


def lmp_dst_window_check(spark: SparkSession, folder: str) -> DataFrame:
    """Node days where the fixed 08:00 UTC window disagrees with the published operating date."""
    rows = _lmp(lmp_rows(spark, folder), "DAM")
    shifted = F.when(operating_window_day("interval_start_gmt") != F.col("opr_date"),
                     F.col("interval_start_gmt"))
    return (rows.groupBy("node", "opr_date")
            .agg(F.count_distinct(shifted).alias("shifted"))
            .filter(F.col("shifted") > 0))


# --- analytics on current prices -----------------------------------------------

def lmp_hub_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly day-ahead spread between the northern and southern trading hubs."""
    rows = _lmp(lmp_rows(spark, folder), "DAM").filter(F.col("node").isin(*TRADING_HUBS))
    cur = current_prices(rows).filter(F.col("mw").isNotNull())
    north = F.col("node") == NORTH_HUB
    wide = cur.groupBy("interval_start_gmt").agg(
        F.max(F.when(north, F.col("mw"))).alias("np15"),
        F.max(F.when(F.col("node") == SOUTH_HUB, F.col("mw"))).alias("sp15"),
        F.max(F.when(north, F.col("opr_date"))).alias("opr_date"),
        F.max(F.when(north, F.col("opr_hour"))).alias("opr_hour"))
    return (wide.filter(F.col("np15").isNotNull() & F.col("sp15").isNotNull())
            .select("interval_start_gmt", "opr_date", "opr_hour", "np15", "sp15",
                    (F.col("np15") - F.col("sp15")).alias("spread")))


def daily_stats(rows: DataFrame) -> DataFrame:
    cur = current_prices(_lmp(rows))
    return (cur.groupBy("node", "market_run_id", "opr_date")
            .agg(F.avg("mw").alias("avg_mw"), F.min("mw").alias("min_mw"), F.max("mw").alias("max_mw"),
                 F.count(F.lit(1)).alias("intervals"),
                 F.count_if(F.col("mw").isNull()).alias("null_prices")))


def lmp_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum, maximum and count of current LMP values per node, market and operating day."""
    return daily_stats(lmp_rows(spark, folder))


def lmp_daily_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentiles (Greenwald-Khanna sketch, mergeable map-side)."""
    cur = current_prices(_lmp(lmp_rows(spark, folder))).filter(F.col("mw").isNotNull())
    q = F.percentile_approx("mw", [0.05, 0.5, 0.95], 10000)
    return (cur.groupBy("node", "market_run_id", "opr_date").agg(q.alias("q"))
            .select("node", "market_run_id", "opr_date",
                    F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


def lmp_monthly_node_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean day-ahead price per node with counts of priced and negative hours."""
    cur = current_prices(_lmp(lmp_rows(spark, folder), "DAM")).filter(F.col("mw").isNotNull())
    return (cur.groupBy("node", F.trunc("opr_date", "month").alias("month"))
            .agg(F.avg("mw").alias("avg_mw"), F.count(F.lit(1)).alias("hours"),
                 F.count_if(F.col("mw") < 0).alias("negative_hours")))


def lmp_hourly_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead price shape per node and month: mean price by hour ending and its ratio to the flat price.

    ``shape`` is the hour's mean divided by the mean of the node's hourly
    means in that month (NULL when that mean is 0), the profile used to shape
    a flat monthly price into hours.  The window runs over at most 24
    aggregated rows per node and month.
    """
    cur = current_prices(_lmp(lmp_rows(spark, folder), "DAM")).filter(F.col("mw").isNotNull())
    hourly = (cur.groupBy("node", F.trunc("opr_date", "month").alias("month"), "opr_hour")
              .agg(F.avg("mw").alias("avg_mw"), F.count(F.lit(1)).alias("days")))
    flat = F.avg("avg_mw").over(Window.partitionBy("node", "month"))
    return hourly.withColumn("shape", F.when(flat != 0, F.col("avg_mw") / flat))


def lmp_top_price_hours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` highest day-ahead price hours per node and month (ties: earlier interval first)."""
    cur = (current_prices(_lmp(lmp_rows(spark, folder), "DAM")).filter(F.col("mw").isNotNull())
           .withColumn("month", F.trunc("opr_date", "month")))
    w = Window.partitionBy("node", "month").orderBy(F.col("mw").desc(), F.col("interval_start_gmt"))
    return (cur.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("node", "month", "rank", "interval_start_gmt", "mw"))


def lmp_rolling_average(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily mean day-ahead price per node (calendar days; gaps skipped)."""
    daily = (daily_stats(lmp_rows(spark, folder).filter(F.col("market_run_id") == "DAM"))
             .filter(F.col("avg_mw").isNotNull())
             .withColumn("day_no", F.datediff(F.col("opr_date"), F.lit("1970-01-01"))))
    w = Window.partitionBy("node").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select("node", "opr_date", F.avg("avg_mw").over(w).alias("avg_7d"),
                        F.count("avg_mw").over(w).cast("int").alias("days"))


def lmp_dam_rtpd_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Real-time hourly mean minus day-ahead price, per node and day-ahead hour."""
    cur = current_prices(_lmp(lmp_rows(spark, folder))).filter(F.col("mw").isNotNull())
    # Date and hour of a zone-less time don't depend on the session's time zone.
    hour = [F.to_date("interval_start_gmt").alias("day"), F.hour("interval_start_gmt").alias("hour")]
    dam = (cur.filter(F.col("market_run_id") == "DAM")
           .select("node", *hour, "interval_start_gmt", F.col("mw").alias("dam_mw")))
    # Real-time intervals are first averaged per node and clock hour, so the
    # join matches one pre-aggregated row per day-ahead hour.
    rt = (cur.filter(F.col("market_run_id") == "RTPD")
          .groupBy("node", *hour)
          .agg(F.avg("mw").alias("rtpd_avg"), F.count(F.lit(1)).cast("int").alias("rtpd_intervals")))
    return (dam.join(rt, ["node", "day", "hour"])
            .select("node", "interval_start_gmt", "dam_mw", "rtpd_avg",
                    (F.col("rtpd_avg") - F.col("dam_mw")).alias("gap"), "rtpd_intervals"))


def lmp_negative_price_runs(spark: SparkSession, folder: str, min_hours: int = 2) -> DataFrame:
    """Maximal runs of consecutive negative day-ahead hours per node, at least ``min_hours`` long.

    Gaps-and-islands: within a node, consecutive hours share
    ``epoch_hour - row_number``; one sort per node over resolved negative hours.
    """
    neg = (current_prices(_lmp(lmp_rows(spark, folder), "DAM"))
           .filter(F.col("mw").isNotNull() & (F.col("mw") < 0))
           .select("node", "interval_start_gmt", "mw"))
    w = Window.partitionBy("node").orderBy("interval_start_gmt")
    epoch_hour = F.datediff(F.to_date("interval_start_gmt"), F.lit("1970-01-01")) * 24 + F.hour("interval_start_gmt")
    islands = neg.withColumn("island", epoch_hour - F.row_number().over(w))
    return (islands.groupBy("node", "island")
            .agg(F.min("interval_start_gmt").alias("run_start"), F.count(F.lit(1)).alias("hours"),
                 F.min("mw").alias("min_mw"))
            .filter(F.col("hours") >= min_hours)
            .select("node", "run_start", "hours", "min_mw"))


# --- reference SQL (DuckDB) used by the tests ------------------------------------

_CURRENT_SQL = """
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY node, market_run_id, lmp_type, interval_start_gmt
                                 ORDER BY captured_at DESC, doc_id DESC) AS rn
    FROM lmp_rows {where}) t WHERE rn = 1)
"""


def _with_current(where: str = "") -> str:
    return "WITH " + _CURRENT_SQL.format(where=where)


LMP_DAY_AHEAD_LOAD_SQL = _with_current(
    "WHERE market_run_id = 'DAM' AND node IN ('TH_NP15_GEN-APND', 'TH_SP15_GEN-APND')") + """
SELECT CAST(interval_start_gmt - INTERVAL 8 HOUR AS DATE) AS day, node, lmp_type, interval_start_gmt,
       interval_end_gmt, opr_date, opr_hour, CAST(mw AS DECIMAL(18,6)) AS price
FROM current
"""

LMP_LATEST_PRICES_SQL = _with_current() + """
, revs AS (SELECT node, market_run_id, lmp_type, interval_start_gmt, count(DISTINCT doc_id) - 1 AS revisions
           FROM lmp_rows GROUP BY ALL)
SELECT c.node, c.market_run_id, c.lmp_type, c.interval_start_gmt, c.opr_date, c.mw, c.doc_id, c.captured_at,
       r.revisions
FROM current c JOIN revs r USING (node, market_run_id, lmp_type, interval_start_gmt)
"""

LMP_CORRECTIONS_SQL = """
SELECT node, market_run_id, lmp_type, interval_start_gmt,
       arg_min(mw, (captured_at, doc_id)) AS first_mw, arg_max(mw, (captured_at, doc_id)) AS last_mw,
       count(DISTINCT mw) AS versions
FROM lmp_rows WHERE mw IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT mw) >= 2
"""

LMP_COMPONENT_CHECK_SQL = _with_current() + """
, wide AS (
  SELECT node, market_run_id, interval_start_gmt,
         max(mw) FILTER (WHERE lmp_type = 'LMP') AS lmp, max(mw) FILTER (WHERE lmp_type = 'MCE') AS mce,
         max(mw) FILTER (WHERE lmp_type = 'MCC') AS mcc, max(mw) FILTER (WHERE lmp_type = 'MCL') AS mcl,
         max(mw) FILTER (WHERE lmp_type = 'MGHG') AS mghg
  FROM current GROUP BY ALL)
SELECT node, market_run_id, interval_start_gmt, lmp, mce + mcc + mcl + mghg AS component_sum,
       lmp - (mce + mcc + mcl + mghg) AS gap
FROM wide
WHERE lmp IS NOT NULL AND mce IS NOT NULL AND mcc IS NOT NULL AND mcl IS NOT NULL AND mghg IS NOT NULL
  AND abs(lmp - (mce + mcc + mcl + mghg)) > 0.0001
"""

LMP_MISSING_INTERVALS_SQL = """
SELECT node, market_run_id, opr_date, present,
       CASE market_run_id WHEN 'DAM' THEN 24 ELSE 96 END - present AS missing
FROM (SELECT node, market_run_id, opr_date,
             count(DISTINCT (opr_hour, opr_interval)) FILTER (WHERE mw IS NOT NULL) AS present
      FROM lmp_rows WHERE lmp_type = 'LMP' AND market_run_id IN ('DAM', 'RTPD') GROUP BY ALL) g
WHERE present < CASE market_run_id WHEN 'DAM' THEN 24 ELSE 96 END
"""

LMP_ARCHIVE_INVENTORY_SQL = """
SELECT doc_id, min(opr_date) AS opr_date, count(DISTINCT member) AS members, count(*) AS rows,
       count(*) - count(DISTINCT (member, node, interval_start_gmt)) AS duplicate_rows,
       max(captured_at) AS captured_at,
       CAST(CAST(max(captured_at) AS DATE) - min(opr_date) AS INTEGER) AS lag_days
FROM lmp_rows GROUP BY doc_id
"""

LMP_DST_WINDOW_CHECK_SQL = """
SELECT node, opr_date, count(*) AS shifted
FROM (SELECT DISTINCT node, interval_start_gmt, opr_date FROM lmp_rows
      WHERE market_run_id = 'DAM' AND lmp_type = 'LMP') d
WHERE CAST(interval_start_gmt - INTERVAL 8 HOUR AS DATE) <> opr_date
GROUP BY ALL
"""

LMP_HUB_SPREAD_SQL = _with_current(
    "WHERE lmp_type = 'LMP' AND market_run_id = 'DAM' AND node IN ('TH_NP15_GEN-APND', 'TH_SP15_GEN-APND')") + """
SELECT n.interval_start_gmt, n.opr_date, n.opr_hour, n.mw AS np15, s.mw AS sp15, n.mw - s.mw AS spread
FROM current n JOIN current s ON n.interval_start_gmt = s.interval_start_gmt
WHERE n.node = 'TH_NP15_GEN-APND' AND s.node = 'TH_SP15_GEN-APND' AND n.mw IS NOT NULL AND s.mw IS NOT NULL
"""

LMP_DAILY_STATS_SQL = _with_current("WHERE lmp_type = 'LMP'") + """
SELECT node, market_run_id, opr_date, avg(mw) AS avg_mw, min(mw) AS min_mw, max(mw) AS max_mw,
       count(*) AS intervals, count(*) FILTER (WHERE mw IS NULL) AS null_prices
FROM current GROUP BY ALL
"""

LMP_MONTHLY_NODE_PRICES_SQL = _with_current("WHERE lmp_type = 'LMP' AND market_run_id = 'DAM'") + """
SELECT node, CAST(date_trunc('month', opr_date) AS DATE) AS month, avg(mw) AS avg_mw, count(*) AS hours,
       count(*) FILTER (WHERE mw < 0) AS negative_hours
FROM current WHERE mw IS NOT NULL GROUP BY ALL
"""

LMP_HOURLY_SHAPE_SQL = _with_current("WHERE lmp_type = 'LMP' AND market_run_id = 'DAM'") + """
, hourly AS (
  SELECT node, CAST(date_trunc('month', opr_date) AS DATE) AS month, opr_hour, avg(mw) AS avg_mw, count(*) AS days
  FROM current WHERE mw IS NOT NULL GROUP BY ALL)
SELECT h.*, CASE WHEN m.flat <> 0 THEN h.avg_mw / m.flat END AS shape
FROM hourly h JOIN (SELECT node, month, avg(avg_mw) AS flat FROM hourly GROUP BY ALL) m USING (node, month)
"""

LMP_TOP_PRICE_HOURS_SQL = _with_current("WHERE lmp_type = 'LMP' AND market_run_id = 'DAM'") + """
SELECT node, month, rank, interval_start_gmt, mw FROM (
  SELECT node, CAST(date_trunc('month', opr_date) AS DATE) AS month, interval_start_gmt, mw,
         CAST(row_number() OVER (PARTITION BY node, date_trunc('month', opr_date)
                                 ORDER BY mw DESC, interval_start_gmt) AS INTEGER) AS rank
  FROM current WHERE mw IS NOT NULL) t
WHERE rank <= 10
"""

LMP_ROLLING_AVERAGE_SQL = _with_current("WHERE lmp_type = 'LMP' AND market_run_id = 'DAM'") + """
, daily AS (SELECT node, opr_date, avg(mw) AS avg_mw FROM current GROUP BY ALL HAVING avg(mw) IS NOT NULL)
SELECT a.node, a.opr_date, avg(b.avg_mw) AS avg_7d, CAST(count(*) AS INTEGER) AS days
FROM daily a JOIN daily b ON a.node = b.node AND b.opr_date BETWEEN a.opr_date - 6 AND a.opr_date
GROUP BY a.node, a.opr_date
"""

LMP_DAM_RTPD_GAP_SQL = _with_current("WHERE lmp_type = 'LMP'") + """
SELECT d.node, d.interval_start_gmt, d.mw AS dam_mw, avg(r.mw) AS rtpd_avg, avg(r.mw) - d.mw AS gap,
       CAST(count(*) AS INTEGER) AS rtpd_intervals
FROM current d JOIN current r
  ON d.node = r.node AND r.interval_start_gmt >= d.interval_start_gmt
 AND r.interval_start_gmt < d.interval_start_gmt + INTERVAL 1 HOUR
WHERE d.market_run_id = 'DAM' AND r.market_run_id = 'RTPD' AND d.mw IS NOT NULL AND r.mw IS NOT NULL
GROUP BY d.node, d.interval_start_gmt, d.mw
"""

LMP_NEGATIVE_PRICE_RUNS_SQL = _with_current("WHERE lmp_type = 'LMP' AND market_run_id = 'DAM'") + """
, neg AS (SELECT node, interval_start_gmt, mw,
                 epoch(interval_start_gmt) / 3600
                 - row_number() OVER (PARTITION BY node ORDER BY interval_start_gmt) AS island
          FROM current WHERE mw IS NOT NULL AND mw < 0)
SELECT node, min(interval_start_gmt) AS run_start, count(*) AS hours, min(mw) AS min_mw
FROM neg GROUP BY node, island HAVING count(*) >= 2
"""

LMP_DISTINCT_NODES_EXACT_SQL = """
SELECT opr_date, market_run_id, count(DISTINCT node) AS nodes
FROM lmp_rows WHERE mw IS NOT NULL GROUP BY ALL
"""

LMP_DAILY_PERCENTILES_EXACT_SQL = _with_current("WHERE lmp_type = 'LMP'") + """
, ranked AS (SELECT node, market_run_id, opr_date, mw,
                    row_number() OVER (PARTITION BY node, market_run_id, opr_date ORDER BY mw) AS r,
                    count(*) OVER (PARTITION BY node, market_run_id, opr_date) AS n
             FROM current WHERE mw IS NOT NULL)
SELECT node, market_run_id, opr_date,
       max(mw) FILTER (WHERE r = greatest(1, ceil(0.05 * n))) AS p05,
       max(mw) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS p50,
       max(mw) FILTER (WHERE r = greatest(1, ceil(0.95 * n))) AS p95
FROM ranked GROUP BY ALL
"""
