"""Exchange settlement jobs from positioned PDF text."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from enermart.plans import exchange
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (exchange.exchange_quarantine, exchange.EXCHANGE_QUARANTINE_SQL),
    (exchange.nodal_rejected_groups, exchange.NODAL_REJECTED_GROUPS_SQL),
], ids=["exchange_quarantine", "nodal_rejected_groups"])
def test_rejections_match_sql(spark, folder_name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same_rows(job(spark, folder), folder, sql)


def _doc(spark, doc_id, feed, path, xml, file_date=dt.date(2019, 1, 18)):
    return (doc_id, "S1", feed, file_date, dt.datetime(2019, 1, 18, 17, 3), path, bytearray(xml.encode()))


SCHEMA = "doc_id string, source string, feed string, file_date date, captured_at timestamp_ntz, " \
         "path string, content binary"


def _row(top, cells, font="2"):
    return "".join(f'<text top="{top}" left="{10 * i}" font="{font}">{c}</text>' for i, c in enumerate(cells))


def test_anchored_rows_withhold_a_malformed_document(spark):
    good = ("<pdf2xml><page number=\"1\">" + '<text top="10" font="1">SCB-Example Basis</text>'
            + _row(100, ["SCB", "Feb19", *map(str, range(9))])
            + _row(120, ["SCB", "Feb-05-19", "x", "x", "x", "x", "1.5", "-0.25", "1,234", "4", "5", "6", "7", "8", "9"])
            + "</page><page number=\"2\">" + _row(100, ["SCB", "Mar19", *map(str, range(9))]) + "</page></pdf2xml>")
    bad = ("<pdf2xml><page number=\"1\">" + '<text top="10" font="1">SCB-Example Basis</text>'
           + _row(100, ["SCB", "Feb19", *map(str, range(9))])
           + _row(120, ["SCB", "Mar19", *map(str, range(10))]) + "</page></pdf2xml>")
    docs = spark.createDataFrame([
        _doc(spark, "a", "ice_xml", "S1/ice_xml/2019/January 2019/SCB_2019_01_18.xml", good),
        _doc(spark, "b", "ice_xml", "S1/ice_xml/2019/January 2019/SCB_2019_01_17.xml", bad),
    ], SCHEMA)
    rows = exchange.exchange_settlements(docs).orderBy("contract_month", "settle_price").collect()
    assert [(r.commodity, r.sale_date, r.contract_month) for r in rows] == [
        ("SCB-Example Basis", dt.date(2019, 1, 18), dt.date(2019, 2, 1)),
        ("SCB-Example Basis", dt.date(2019, 1, 18), dt.date(2019, 2, 1)),
        ("SCB-Example Basis", dt.date(2019, 1, 18), dt.date(2019, 3, 1))]
    wide = [r for r in rows if r.total_volume == 1234][0]
    assert float(wide.settle_price) == 1.5 and float(wide.settle_change) == -0.25 and wide.spread_volume == 9
    quarantined = exchange.bad_documents(exchange.anchored_rows(exchange.ice_documents(docs))).collect()
    assert [(r.doc_id, r.bad_rows, r.widths) for r in quarantined] == [("b", 1, [12])]


def test_chunked_rows_drop_partial_groups(spark):
    row_a = ["GLEP", "1/31/2019", "23.5", "-0.1", "45,224", "220", "1286", "97", "77"]
    row_b = ["ZEPQ", "2/28/2019", "26.9", "0.4", "35,674", "170", "338", "87", "206"]
    xml = ("<pdf2xml><page number=\"1\">" + '<text top="30" font="0">End of Day</text>' + _row(90, row_a)
           + _row(106, row_a) + "</page><page number=\"2\">" + _row(90, row_b) + _row(106, row_b[:8])
           + '<text top="900" font="0">18-Jan-19</text></page></pdf2xml>')
    docs = spark.createDataFrame([_doc(spark, "n", "nodal_xml", "S1/nodal_xml/2019/January 2019/EOD.xml", xml)],
                                 SCHEMA)
    rows = exchange.nodal_futures(docs).orderBy("rank").collect()
    assert [(r.contract_code, r.expiry, r.rank, r.sale_date) for r in rows] == [
        ("GLEP", dt.date(2019, 1, 31), 1, dt.date(2019, 1, 18)),
        ("ZEPQ", dt.date(2019, 2, 28), 2, dt.date(2019, 1, 18))]
    assert rows[0].open_interest == 45224
    groups = exchange.nodal_groups(docs).filter(F.size("cells") % 9 != 0).collect()
    assert [(g.top, len(g.cells)) for g in groups] == [(106, 17)]


def test_nodal_contracts_are_unique(spark, sf001):
    """A holiday repeat carries the sale date of the file before it and adds no rows."""
    table = exchange.nodal_futures_load(spark, sf001)
    keys = ["source", "sale_date", "contract_code", "expiry"]
    assert table.groupBy(*keys).count().filter("count > 1").count() == 0
    last = table.groupBy("source", "sale_date").agg((F.max("rank") == F.count("*")).alias("whole")).filter("not whole")
    assert last.count() == 0
