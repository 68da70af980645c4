"""Forecasts, basis, price versions and storage value against SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from enermart.plans import lmp, lmp_analysis
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(lmp_analysis.lmp_node_basis, lmp_analysis.LMP_NODE_BASIS_SQL),
                                     (lmp_analysis.lmp_price_history, lmp_analysis.LMP_PRICE_HISTORY_SQL)], ids=["basis", "history"])
def test_jobs_match_sql(spark, folder_name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same_rows(job(spark, folder), folder, sql)


def test_basis_is_shuffled_once_before_the_monthly_means(spark, sf001):
    plan = lmp_analysis.lmp_node_basis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2


def test_a_version_ends_where_the_next_begins(spark):
    at = lambda d: dt.datetime(2019, 1, d)
    prices = [("a1", 1, 5.0), ("a2", 2, 5.0), ("a3", 3, None), ("a4", 3, 6.0), ("a5", 4, None), ("a6", 5, 5.0)]
    rows = [(doc, at(d), mw, "n", "DAM", "LMP", at(9)) for doc, d, mw in prices]
    df = spark.createDataFrame(rows, "doc_id string, captured_at timestamp_ntz, mw double, node string, market_run_id string, lmp_type string, interval_start_gmt timestamp_ntz")
    found = [tuple(r) for r in lmp_analysis.price_versions(df).orderBy("version").select("version", "mw", "valid_from", "valid_to").collect()]
    assert found == [(1, 5.0, at(1), at(3)), (2, 6.0, at(3), at(4)), (3, None, at(4), at(5)), (4, 5.0, at(5), None)]


def _plain_revenue(prices: list[float]) -> float:
    best = 0.0
    for actions in product((-1, 0, 1), repeat=len(prices)):
        stored, earned = 0, 0.0
        for action, price in zip(actions, prices):
            stored += action
            earned += {1: -price, 0: 0.0, -1: 0.85 * price}[action]
            if not 0 <= stored <= 4:
                break
        else:
            best = max(best, earned)
    return best


def test_storage_revenue_is_the_best_of_all_plans(spark):
    draw = random.Random(4)
    days = [[draw.choice([None, -20.0, 0.0, draw.uniform(-5, 90)]) for _ in range(8)] for _ in range(12)] + [[-1.0] * 8, [None] * 8]
    rows = [(f"n{k}", dt.date(2019, 1, 1), dt.datetime(2019, 1, 1, h), p) for k, day in enumerate(days) for h, p in enumerate(day)]
    draw.shuffle(rows)
    found = lmp_analysis.storage_revenue(spark.createDataFrame(rows, "node string, opr_date date, interval_start_gmt timestamp_ntz, mw double")).collect()
    assert {r["node"]: (r["priced_hours"], pytest.approx(r["revenue"])) for r in found} == {
        f"n{k}": (len(own), _plain_revenue(own)) for k, day in enumerate(days) if (own := [p for p in day if p is not None])}


def _hourly(spark, seed: int = 1, changed_from: int | None = None):
    """Made-up hourly prices of 40 days with a daily shape and days that are dear as a whole."""
    draw, rows = random.Random(seed), []
    for day in range(40):
        level, start = draw.gauss(0, 10), dt.datetime(2019, 1, 1, 8) + dt.timedelta(days=day)
        for hour in range(24):
            price = 40 + 15 * (hour > 12) + level + draw.gauss(0, 8)
            if changed_from is not None and day >= changed_from:
                price *= 3
            rows.append(("hub", start.date(), start + dt.timedelta(hours=hour), None if draw.random() < 0.03 else round(price, 4)))
    return spark.createDataFrame(rows, "node string, day date, interval_start_gmt timestamp_ntz, price double")


def test_forecasts_use_earlier_days_only(spark):
    before, after = ({r["interval_start_gmt"]: r["forecast"] for r in lmp_analysis.forecast_prices(_hourly(spark, 1, at)).collect()} for at in (None, 20))
    last = dt.datetime(2019, 1, 21, 8) + dt.timedelta(hours=23)  # of the first changed day
    assert len(before) == 33 * 24 and None not in before.values()
    assert {t for t in before if t <= last and before[t] != after[t]} == set()
    assert any(before[t] != after[t] for t in before if t > last)


def _errors(forecast, prices) -> tuple[float, float]:
    old = prices.select("node", (F.col("interval_start_gmt") + F.expr("INTERVAL 1 DAY")).alias("interval_start_gmt"), F.col("price").alias("old"))
    both = forecast.join(old, ["node", "interval_start_gmt"]).where("price is not null and old is not null")
    return tuple(both.select(F.avg(F.abs(F.col("forecast") - F.col("price"))), F.avg(F.abs(F.col("old") - F.col("price")))).first())


def test_forecasts_beat_the_price_of_the_day_before(spark, sf001):
    made_up = _hourly(spark, 2)
    stored = lmp.lmp_day_ahead_load(spark, sf001).where("lmp_type = 'LMP'")
    for forecast, prices in ((lmp_analysis.forecast_prices(made_up), made_up), (lmp_analysis.hub_price_forecast(spark, sf001), stored)):
        ours, persistence = _errors(forecast, prices)
        assert ours < persistence
