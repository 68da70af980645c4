"""Inputs that once stopped a job or lost rows: empty table rows, undated names, missing reports, clock changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from enermart.functions.text import document_name, title_pieces
from enermart.plans import lmp, sites, spot_gas


def test_names_trim_all_white_space_and_keep_long_texts(spark):
    rows = spark.createDataFrame([("\n   Rule 1: Gas/Electric \r\n",)], "t string")
    assert rows.select(document_name("t")).first()[0] == "Rule 1- Gas Electric.pdf"
    long = "a" * 1_200_000
    assert len(spark.createDataFrame([(long,)], "t string").select(title_pieces("t")).first()[0]) == len(long)


def test_only_the_newest_gas_slot_is_pending(spark):
    """The report of Wednesday the 9th is missing: Tuesday's slot has no successor, yet later reports exist."""
    day = lambda d: dt.date(2019, 1, d)
    headers = spark.createDataFrame(
        [(f"d{d}", "desk", day(d), day(d), day(f)) for d, f in ((7, 8), (8, 9), (10, 11), (11, 14))] + [("x", "desk", day(3), None, None), ("y", "desk", day(4), None, None)],
        "doc_id string, source string, file_date date, trade_date date, flow_date date")
    slots = {r["doc_id"]: (r["slot_date"], r["holiday"]) for r in spot_gas.flow_slots(headers).collect()}
    assert slots["d7"] == (day(8), False)
    assert slots["d8"] == (day(9), None)
    assert len(slots) == 6


def test_hours_do_not_depend_on_the_time_zone(spark, sf0001):
    found = []
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        text = F.col("interval_start_gmt").cast("string")
        found.append(sorted(map(tuple, lmp.lmp_dam_rtpd_gap(spark, sf0001).select("node", text, "rtpd_intervals").collect())))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] and found[0] == found[1]


def test_search_follows_a_chain_to_its_end(spark):
    """Each made-up page links only to the next one."""
    root = "http://desk.example/"
    url = lambda k: root if k == 0 else f"{root}p{k}.html"
    pages = spark.createDataFrame([(k, url(k), None, 200, f'<a href="{url(k + 1)}">next</a>') for k in range(7)], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    hops = {r["page_id"]: r["hops"] for r in sites.reachable_pages(pages).collect()}
    assert hops == {k: k for k in range(7)}
