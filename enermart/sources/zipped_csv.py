"""Decoder for downloaded price archives: ZIP files holding one CSV member per market and price type.

An archive is read in two steps, so that a large one is shared out.  The first lists its members
and cuts out each one's compressed bytes as they are.  These are dealt to tasks member by member;
the second step inflates a member piece by piece and reads its lines.  Archives come from
``spark.read.format("binaryFile")`` or any table with a binary content column.

Columns are found by header name.  An archive that can't be opened, and a member that is damaged
or lacks a column, gives one row with an ``error`` and no prices; all others are read as usual.
"""

from __future__ import annotations

import csv
import io
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enermart.sources.pieces import in_pieces
from enermart.sources.tables import spread_by

#: Columns of the price table and their header names as published; archives may use either.
LMP_COLUMNS = {"interval_start_gmt": "INTERVALSTARTTIME_GMT", "interval_end_gmt": "INTERVALENDTIME_GMT",
               "opr_date": "OPR_DT", "opr_hour": "OPR_HR", "opr_interval": "OPR_INTERVAL", "node": "NODE",
               "market_run_id": "MARKET_RUN_ID", "lmp_type": "LMP_TYPE", "mw": "MW"}
#: Bytes that are inflated at once.
INFLATED = 1 << 20

_KEYS = "doc_id string, captured_at timestamp_ntz, member string"
_KEYS_ARROW = [pa.field("doc_id", pa.string()), pa.field("captured_at", pa.timestamp("us")), pa.field("member", pa.string())]
_MEMBERS = f"{_KEYS}, number int, method int, crc long, packed binary, error string"
_MEMBERS_ARROW = pa.schema([*_KEYS_ARROW, pa.field("number", pa.int32()), pa.field("method", pa.int32()), pa.field("crc", pa.int64()),
                            pa.field("packed", pa.binary()), pa.field("error", pa.string())])
_CELLS = f"{_KEYS}, {', '.join(f'{c} string' for c in LMP_COLUMNS)}, error string"
_CELLS_ARROW = pa.schema([*_KEYS_ARROW, *[pa.field(c, pa.string()) for c in LMP_COLUMNS], pa.field("error", pa.string())])


def _members_of(blob: bytes) -> Iterator[tuple]:
    """Name, number, method, checksum and compressed bytes of every CSV member."""
    archive = zipfile.ZipFile(io.BytesIO(blob))
    for number, info in enumerate(archive.infolist()):
        if info.is_dir() or not info.filename.lower().endswith(".csv"):
            continue
        lengths = blob[info.header_offset + 26 : info.header_offset + 30]  # of the name and the extra field in the member's own header
        if len(lengths) < 4:
            yield info.filename, number, None, None, None, "member lies outside the archive"
            continue
        start = info.header_offset + 30 + sum(struct.unpack("<HH", lengths))
        yield info.filename, number, info.compress_type, info.CRC, blob[start : start + info.compress_size], None


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, captured_at, content in zip(*batch.columns, strict=True):
            key = (doc_id.as_py(), captured_at.as_py())
            try:
                rows = [(*key, *m) for m in _members_of(content.as_py() or b"")]
            except (zipfile.BadZipFile, ValueError, OSError) as problem:
                rows = [(*key, None, None, None, None, None, f"archive cannot be opened: {problem}")]
            yield from in_pieces(rows, _MEMBERS_ARROW)


def _inflated(packed: bytes, method: int) -> Iterator[bytes]:
    if method == zipfile.ZIP_STORED:
        yield packed
        return
    if method != zipfile.ZIP_DEFLATED:
        raise ValueError(f"compression method {method}")
    inflate = zlib.decompressobj(-zlib.MAX_WBITS)
    while packed and not inflate.eof:
        yield inflate.decompress(packed, INFLATED)
        packed = inflate.unconsumed_tail
    if not inflate.eof:
        raise ValueError("compressed data ends early")


def _lines(pieces: Iterator[bytes]) -> Iterator[str]:
    rest = b""
    for piece in pieces:
        *whole, rest = (rest + piece).split(b"\n")
        yield from (line.decode(errors="replace") for line in whole)
    yield rest.decode(errors="replace")


def _cells(packed: bytes, method: int, crc: int, only: Mapping[str, Collection[str]]) -> Iterator[list[str]]:
    """The wanted cells of every line that has the values in ``only``; a damaged member fails before its first line."""
    found = 0
    for piece in _inflated(packed, method):
        found = zlib.crc32(piece, found)
    if found != crc:
        raise ValueError("checksum differs")
    lines = csv.reader(_lines(_inflated(packed, method)))
    header = [name.strip().upper() for name in next(lines, [])]
    places = [next((header.index(n) for n in (column.upper(), published) if n in header), None) for column, published in LMP_COLUMNS.items()]
    if None in places:
        raise ValueError("no column " + list(LMP_COLUMNS)[places.index(None)])
    kept = [(places[list(LMP_COLUMNS).index(column)], frozenset(values)) for column, values in only.items()]
    for line in lines:
        if all(k < len(line) and line[k].strip() in values for k, values in kept) and any(cell.strip() for cell in line):
            yield [line[k].strip() or None if k < len(line) else None for k in places]


def _read(batches: Iterator[pa.RecordBatch], only: Mapping[str, Collection[str]]) -> Iterator[pa.RecordBatch]:
    none = [None] * len(LMP_COLUMNS)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, captured_at, member, _, method, crc, packed, error in zip(*batch.columns, strict=True):
            key = (doc_id.as_py(), captured_at.as_py(), member.as_py())
            if error.is_valid:
                yield (*key, *none, error.as_py())
                continue
            try:
                for cells in _cells(packed.as_py(), method.as_py(), crc.as_py(), only):
                    yield (*key, *cells, None)
            except (ValueError, zlib.error, csv.Error) as problem:
                yield (*key, *none, f"member is damaged: {problem}")

    for batch in batches:
        yield from in_pieces(rows(batch), _CELLS_ARROW)


def _gmt(text: str) -> Column:
    """Timestamp from ``2019-01-01T08:00:00-00:00`` or ``2019-01-01 08:00:00``, as UTC wall-clock time."""
    return F.regexp_replace(text, r"(Z|[-+]00:?00)$", "").try_cast("timestamp_ntz")


def read_archives(archives: DataFrame, only: Mapping[str, Collection[str]] | None = None) -> DataFrame:
    """Typed price rows of every archive (``doc_id``, ``captured_at`` and ``content``), and a row with an ``error`` for what can't be read.

    ``only`` gives the values to keep in some columns, as text.  All lines are read; those with other values
    are dropped at once, so they are neither typed nor handed on.
    """
    members = archives.select("doc_id", "captured_at", "content").mapInArrow(_listed, _MEMBERS)
    cells = spread_by(members, "doc_id", "number").mapInArrow(lambda batches: _read(batches, only or {}), _CELLS)
    return cells.select(
        "doc_id", "member", F.col("opr_date").try_cast("date").alias("opr_date"),
        F.col("opr_hour").try_cast("int").alias("opr_hour"), F.col("opr_interval").try_cast("int").alias("opr_interval"),
        _gmt("interval_start_gmt").alias("interval_start_gmt"), _gmt("interval_end_gmt").alias("interval_end_gmt"),
        "node", "market_run_id", "lmp_type", F.col("mw").try_cast("double").alias("mw"), "captured_at", "error")


def lmp_archive_rows(archives: DataFrame) -> DataFrame:
    """The price rows alone, with the columns of the price table."""
    return read_archives(archives).where("error is null").drop("error")
