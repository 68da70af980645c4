"""Price archives: rows rendered into ZIP archives of CSV members decode back to the same rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
import zlib

from enermart.plans import price_archives
from enermart.sources import zipped_csv
from enermart.sources.day_store import read_days
from enermart.sources.zipped_csv import lmp_archive_rows

HEADER = "INTERVALSTARTTIME_GMT,INTERVALENDTIME_GMT,OPR_DT,OPR_HR,OPR_INTERVAL,NODE_ID,NODE,MARKET_RUN_ID,LMP_TYPE,MW,GROUP"


def _archive(members: dict[str, list[tuple]]) -> bytearray:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, rows in members.items():
            lines = [HEADER]
            for start, end, day, hour, interval, node, market, kind, mw in rows:
                lines.append(f"{start:%Y-%m-%dT%H:%M:%S}-00:00,{end:%Y-%m-%dT%H:%M:%S}-00:00,{day},{hour},{interval},"
                             f"{node},{node},{market},{kind},{'' if mw is None else mw},1")
            z.writestr(name, "\r\n".join(lines) + "\r\n")
        z.writestr("readme.txt", "not a price member")
    return bytearray(buf.getvalue())


def test_archive_round_trip(spark):
    t0 = dt.datetime(2019, 1, 1, 8)
    hour = dt.timedelta(hours=1)
    # Invented prices, including a null, a negative price and a repeated line.
    dam = [(t0 + k * hour, t0 + (k + 1) * hour, dt.date(2019, 1, 1), k + 1, 0, "TH_NP15_GEN-APND", "DAM", "LMP", v)
           for k, v in enumerate([31.5, None, -2.25])]
    dam.append(dam[0])
    rt = [(t0, t0 + dt.timedelta(minutes=15), dt.date(2019, 1, 1), 1, 1, "NODE A", "RTPD", "MCC", 0.125)]
    blob = _archive({"20190101_DAM_LMP.csv": dam, "20190101_RTPD_MCC.csv": rt})
    cap = dt.datetime(2018, 12, 31, 13, 0)
    archives = spark.createDataFrame([("a1", cap, blob), ("broken", cap, bytearray(b"not a zip"))],
                                     "doc_id string, captured_at timestamp_ntz, content binary")
    got = sorted((r.member, r.interval_start_gmt, r.interval_end_gmt, r.opr_date, r.opr_hour, r.opr_interval, r.node,
                  r.market_run_id, r.lmp_type, r.mw)
                 for r in lmp_archive_rows(archives).collect())
    want = sorted([("20190101_DAM_LMP.csv", s, e, d, h, i, n, m, k, v) for s, e, d, h, i, n, m, k, v in dam]
                  + [("20190101_RTPD_MCC.csv", s, e, d, h, i, n, m, k, v) for s, e, d, h, i, n, m, k, v in rt],
                  key=lambda x: tuple((v is None, str(v)) for v in x))
    got = sorted(got, key=lambda x: tuple((v is None, str(v)) for v in x))
    assert got == want


def test_damage_costs_only_itself(spark, tmp_path):
    start = dt.datetime(2019, 1, 1, 8)
    row = lambda hub, price: (start, start + dt.timedelta(hours=1), dt.date(2019, 1, 1), 1, 0, hub, "DAM", "LMP", price)
    north, south = "TH_NP15_GEN-APND", "TH_SP15_GEN-APND"
    whole = _archive({"a.csv": [row(north, 10.0)], "b.csv": [row(south, 20.0)]})
    damaged = bytearray(_archive({"a.csv": [row(north, 11.0)], "b.csv": [row(south, 21.0)]}))
    at = damaged.index(b"LMP,21.0")
    damaged[at + 4] = ord("9")  # the price is changed, its checksum is not
    odd = io.BytesIO()
    with zipfile.ZipFile(odd, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("no_price.csv", "NODE,OPR_DT\r\nx,2019-01-01\r\n")
        z.writestr("empty.csv", "")
        z.writestr("table_names.csv", "mw,lmp_type,market_run_id,node,interval_end_gmt,interval_start_gmt,opr_interval,opr_hour,opr_date\n"
                                      f'"5.5","MCC",DAM,{north},2019-01-01 09:00:00,2019-01-01 08:00:00,0,1,2019-01-01')
    blobs = [whole, damaged, whole[: len(whole) // 2], bytearray(odd.getvalue()), None, bytearray()]
    rows = [(f"d{k}", dt.datetime(2019, 1, 2 + k), b) for k, b in enumerate(blobs)]
    archives = spark.createDataFrame(rows, "doc_id string, captured_at timestamp_ntz, content binary")
    root = str(tmp_path / "tables")
    stored = price_archives.store_archive_prices(archives, root)
    assert sorted((r["node"], r["lmp_type"], float(r["price"])) for r in stored.collect()) == [(north, "LMP", 11.0), (north, "MCC", 5.5), (south, "LMP", 20.0)]
    audit = sorted((r["doc_id"], str(r["member"])) for r in read_days(spark, root, "lmp_archive_audit").collect())
    assert audit == [("d1", "b.csv"), ("d2", "None"), ("d3", "empty.csv"), ("d3", "no_price.csv"), ("d4", "None"), ("d5", "None")]


def test_long_members_are_inflated_in_pieces(spark, monkeypatch):
    text = "".join(f"line {k}\r\n" for k in range(5000)).encode()
    packed = zlib.compressobj(wbits=-15)
    monkeypatch.setattr(zipped_csv, "INFLATED", 1000)
    pieces = list(zipped_csv._inflated(packed.compress(text) + packed.flush(), zipfile.ZIP_DEFLATED))
    assert max(map(len, pieces)) <= 1000 and b"".join(pieces) == text
    assert [line.strip() for line in zipped_csv._lines(iter(pieces))] == [*text.decode().split("\r\n")]


def test_other_lines_are_dropped_while_reading():
    # Made-up lines: one to keep, one of another node, a short one and a blank one.
    text = (HEADER + "\r\n" + "".join(f"2019-01-01T08:00:00-00:00,,2019-01-01,1,0,x, {node} ,DAM,LMP,1.5,1\r\n" for node in "AB") + "x\r\n\r\n").encode()
    cells = lambda only: [c[5] for c in zipped_csv._cells(text, zipfile.ZIP_STORED, zlib.crc32(text), only)]
    assert cells({"node": ["A"], "market_run_id": ["DAM"]}) == ["A"]
    assert cells({}) == ["A", "B", None]
