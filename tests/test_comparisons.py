"""Worked examples of the jobs that set two tables against each other (all prices made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from enermart.plans import comparisons

JAN, FEB = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
GAS = "source string, flow_start_date date, hub string, midpoint decimal(18,6)"
FUTURES = "source string, sale_date date, delivery_date date, settlement decimal(18,6)"


def _gas(spark):
    return spark.createDataFrame([("a", dt.date(2019, 1, 5), "National", D(3)), ("a", dt.date(2019, 1, 6), "National", D(5)), ("a", dt.date(2019, 1, 7), "National", None),
                                  ("a", dt.date(2019, 1, 7), "Hub", D(90)), ("a", dt.date(2019, 1, 8), "National", D(0)), ("b", dt.date(2019, 2, 1), "National", None)], GAS)


def test_futures_against_the_spot_price(spark):
    sold = [("a", dt.date(2018, 12, 3), JAN, D(3)), ("a", dt.date(2018, 12, 4), JAN, D(4)), ("a", dt.date(2018, 12, 5), JAN, None),
            ("a", dt.date(2018, 11, 30), JAN, D(1)), ("a", dt.date(2019, 1, 2), JAN, D(50)), ("a", dt.date(2018, 12, 3), FEB, D(3)), ("b", dt.date(2018, 12, 3), JAN, D(3))]
    found = comparisons.futures_errors(spark.createDataFrame(sold, FUTURES), _gas(spark)).collect()
    spot = pytest.approx(8 / 3)
    assert {r["months_ahead"]: (r["source"], r["delivery_date"], r["spot_price"], r["spot_days"], r["sale_days"], r["avg_settlement"], r["bias"], r["abs_error"]) for r in found} == {
        1: ("a", JAN, spot, 3, 2, 3.5, pytest.approx(3.5 - 8 / 3), pytest.approx(3.5 - 8 / 3)), 2: ("a", JAN, spot, 3, 1, 1.0, pytest.approx(1 - 8 / 3), pytest.approx(8 / 3 - 1))}


def test_heat_rates(spark):
    power = [("a", dt.date(2019, 1, d), "West", "On-Peak", "Hub", D(index) if index else None) for d, index in ((5, 30), (6, None), (7, 30), (8, 30), (9, 30))] + [("b", dt.date(2019, 1, 5), "West", "On-Peak", "Hub", D(30))]
    found = comparisons.heat_rates(spark.createDataFrame(power, "source string, delivery_date date, region string, period string, hub string, index decimal(18,6)"), _gas(spark)).collect()
    assert sorted((r["source"], r["delivery_date"].day, r["gas_price"], r["heat_rate"]) for r in found if r["heat_rate"] is not None) == [("a", 5, D(3), 10.0)]
    assert len(found) == len(power)


def test_delivered_prices(spark):
    basis = [("a", "SCB-Sumas", JAN, FEB, D("-0.5")), ("a", "PGE-City", JAN, JAN, D(1)), ("a", "SCL-x", JAN, FEB, None), ("a", "scb-y", JAN, FEB, D(1)), ("b", "SCB-Sumas", JAN, FEB, D(1))]
    settlements = spark.createDataFrame(basis, "source string, commodity string, sale_date date, contract_month date, settle_price decimal(18,6)")
    futures = spark.createDataFrame([("a", JAN, FEB, D("3.123456")), ("b", FEB, FEB, D(9))], FUTURES)
    found = comparisons.delivered_prices(settlements, futures).collect()
    assert sorted((r["source"], r["commodity"], r["benchmark"], r["delivered_price"]) for r in found if r["delivered_price"] is not None) == [("a", "SCB-Sumas", D("3.123456"), D("2.623456"))]
    assert len(found) == 4
