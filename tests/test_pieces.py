"""Decoder output in pieces: bounded, whole and in order."""

from __future__ import annotations

import pyarrow as pa
import pytest

from enermart.sources.pieces import in_pieces

SCHEMA = pa.schema([("n", pa.int32()), ("text", pa.string())])


@pytest.mark.parametrize(("limits", "sizes"), [((3, 1000), [3, 3, 1]), ((100, 10), [3, 1, 3]), ((100, 1000), [7])])
def test_pieces_hold_all_rows_within_limits(limits, sizes):
    rows = list(enumerate(["abcd", None, "efghij", "a text longer than a piece", "", "klmno", "pqrst"]))
    pieces = list(in_pieces(iter(rows), SCHEMA, *limits))
    assert [p.num_rows for p in pieces] == sizes
    assert [tuple(r.values()) for p in pieces for r in p.to_pylist()] == rows


def test_no_rows_give_no_piece():
    assert list(in_pieces(iter([]), SCHEMA)) == []
