"""LMP jobs checked against independent DuckDB SQL over the stored price archives."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from enermart.plans import lmp
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (lmp.lmp_day_ahead_load, lmp.LMP_DAY_AHEAD_LOAD_SQL),
    (lmp.lmp_latest_prices, lmp.LMP_LATEST_PRICES_SQL),
    (lmp.lmp_corrections, lmp.LMP_CORRECTIONS_SQL),
    (lmp.lmp_component_check, lmp.LMP_COMPONENT_CHECK_SQL),
    (lmp.lmp_missing_intervals, lmp.LMP_MISSING_INTERVALS_SQL),
    (lmp.lmp_archive_inventory, lmp.LMP_ARCHIVE_INVENTORY_SQL),
    (lmp.lmp_dst_window_check, lmp.LMP_DST_WINDOW_CHECK_SQL),
    (lmp.lmp_hub_spread, lmp.LMP_HUB_SPREAD_SQL),
    (lmp.lmp_daily_stats, lmp.LMP_DAILY_STATS_SQL),
    (lmp.lmp_monthly_node_prices, lmp.LMP_MONTHLY_NODE_PRICES_SQL),
    (lmp.lmp_hourly_shape, lmp.LMP_HOURLY_SHAPE_SQL),
    (lmp.lmp_top_price_hours, lmp.LMP_TOP_PRICE_HOURS_SQL),
    (lmp.lmp_rolling_average, lmp.LMP_ROLLING_AVERAGE_SQL),
    (lmp.lmp_dam_rtpd_gap, lmp.LMP_DAM_RTPD_GAP_SQL),
    (lmp.lmp_negative_price_runs, lmp.LMP_NEGATIVE_PRICE_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, tol=1e-9)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_nodes_within_error(spark, folder_name):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = {(r.opr_date, r.market_run_id): r.nodes for r in lmp.lmp_distinct_nodes_approx(spark, folder).collect()}
    _, exact = duckdb_rows(folder, lmp.LMP_DISTINCT_NODES_EXACT_SQL)
    assert len(got) == len(exact)
    for d, m, n in exact:
        assert abs(got[(d, m)] - n) <= 0.05 * n


def test_percentiles_within_rank_tolerance(spark, sf001):
    got = lmp.lmp_daily_percentiles(spark, sf001)
    cur = (lmp.current_prices(lmp.lmp_rows(spark, sf001).filter(F.col("lmp_type") == "LMP"))
           .filter(F.col("mw").isNotNull())
           .groupBy("node", "market_run_id", "opr_date").agg(F.sort_array(F.collect_list("mw")).alias("v")))
    values = {(r.node, r.market_run_id, r.opr_date): r.v for r in cur.collect()}
    rows = got.collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[(r.node, r.market_run_id, r.opr_date)]
        n = len(v)
        slack = max(1, int(0.01 * n))
        for q, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_odd_rows_resolve_to_unique_keys(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = lmp.lmp_latest_prices(spark, folder)
    assert df.count() == df.select(*lmp.PRICE_KEY).distinct().count()
