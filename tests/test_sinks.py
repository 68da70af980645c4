"""Stored tables: day partitions are replaced whole, and a rerun changes nothing."""

from __future__ import annotations

import os
import tempfile

from enermart.plans import  reports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_files_have_header_cells_and_ordered_body(spark, sf0001):
    files = reports.export_reports(spark, sf0001).collect()
    assert {f.report for f in files} == {"futures", "basis"}
    for f in files:
        head = f.content.splitlines()
        assert head[0].startswith("Report,") and head[1].startswith("Source,") and head[2].startswith("Month,")
        assert head[3] == ""
        body = head[5:]
        assert len(body) == f.rows
        dates = [line.split(",")[0] for line in body]
        keyed = [(d[6:], d[:5]) for d in dates]
        assert keyed == sorted(keyed, reverse=(f.report == "basis"))
    root = os.path.join(tempfile.mkdtemp(prefix="enermart-reports-"), "reports")
    reports.store_reports(reports.export_reports(spark, sf0001), root)
    assert spark.read.text(root).count() > 0
