"""Arrow output of decoders in pieces of limited size, however much one input batch holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: A piece ends once it has this many rows or characters of text.
PIECE_ROWS = 10_000
PIECE_CHARS = 16 << 20


def in_pieces(rows: Iterable[tuple], schema: pa.Schema, piece_rows: int = PIECE_ROWS,
              piece_chars: int = PIECE_CHARS) -> Iterator[pa.RecordBatch]:
    """All rows, in order; the last value of a row is its text, which may be null.

    Only one piece is held at a time.  A single row is never split, so a text longer than
    ``piece_chars`` ends its piece.
    """
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= piece_rows or chars >= piece_chars:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
