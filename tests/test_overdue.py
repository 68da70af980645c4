"""Overdue files from a stream equal SQL over all captures, and each notice is given once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from enermart.streaming import overdue


def test_an_alert_is_closed_by_the_late_file(spark):
    monday = dt.date(2019, 1, 7)
    at = lambda day, hour=9: dt.datetime(2019, 1, day, hour)

    def arrivals(*captures):  # made-up captures: feed, day of the file, moment of capture
        rows = [("S", feed, monday.replace(day=day), f"S/{feed}/x", when) for feed, day, when in captures]
        return overdue.arrivals_of(spark.createDataFrame(rows, "source string, feed string, file_date date, path string, captured_at timestamp_ntz"))

    def notices(state, given):
        return sorted((r["notice"], r["feed"], r["file_date"].day) for r in overdue.new_notices(state, given).where("feed = 'settle_csv'").collect())

    none = spark.createDataFrame([], overdue.NOTICES)
    first = arrivals(("futures_json", 7, at(7)), ("futures_json", 8, at(8, 23)))
    assert notices(first, none) == []  # the file of Monday is due on Tuesday, which has not ended
    later = arrivals(("futures_json", 7, at(7)), ("futures_json", 8, at(9)))
    assert notices(later, none) == [("alert", "settle_csv", 7)]
    given = overdue.new_notices(later, none)
    came = arrivals(("futures_json", 7, at(7)), ("futures_json", 8, at(9)), ("settle_csv", 7, at(9, 12)))
    assert notices(came, given) == [("closed", "settle_csv", 7)]
    assert notices(came, given.union(overdue.new_notices(came, given))) == []
    assert notices(came, none) == [("alert", "settle_csv", 7), ("closed", "settle_csv", 7)]
