"""Cleaning of scraped report cells as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for empty cells, ``N.A.`` and cells that are only a run of ``-`` or ``*``."""
    s = F.trim(_col(c))
    return s.isNull() | (s == "") | (F.upper(s) == "N.A.") | s.rlike(r"^(-+|\*+)$")


def normalize_missing(c) -> Column:
    """NULL for missing markers, otherwise the text with trailing spaces removed."""
    return F.when(~is_missing(c), F.rtrim(_col(c)))


def clean_number(c, dtype: str = PRICE) -> Column:
    """Number from text with letter flags and thousands commas removed (``3.125B``, ``1,234``)."""
    s = F.regexp_replace(F.trim(_col(c)), r"[A-Za-z,]", "")
    return F.when(~is_missing(c) & s.rlike(r"\d"), s.try_cast(dtype))


def digits_only(c) -> Column:
    """Integer from the digits of a cell (``2,499`` gives 2499); NULL without digits."""
    s = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(s != "", s.try_cast("bigint"))


def signed_change(c, dtype: str = PRICE) -> Column:
    """Signed price change; ``UNCH`` is 0."""
    s = F.upper(F.trim(_col(c)))
    return F.when(s == "UNCH", F.lit(0).cast(dtype)).otherwise(clean_number(c, dtype))


def integer_cell(c) -> Column:
    """Whole number with commas removed; keeps the sign (``-1,234`` gives -1234)."""
    s = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(s.rlike(r"^[-+]?\d+$"), s.try_cast("bigint")) \
        .otherwise(s.try_cast("decimal(38,6)").cast("bigint"))


def decode_entities(c) -> Column:
    """Decode the character references that appear in report cells."""
    s = _col(c)
    for entity, char in [("&#39;", "'"), ("&apos;", "'"), ("&quot;", '"'), ("&lt;", "<"),
                         ("&gt;", ">"), ("&nbsp;", " "), ("&amp;", "&")]:
        s = F.replace(s, F.lit(entity), F.lit(char))
    return s


def clean_label(c) -> Column:
    """Remove ``*`` and surrounding spaces from a region or period label."""
    return F.trim(F.translate(_col(c), "*", ""))


def title_pieces(c) -> Column:
    """Title-case each word piece, so ``Off-peak`` becomes ``Off-Peak``.

    Every letter that follows a non-letter (or starts the text) is upper-cased
    and every other letter lower-cased, like Python's ``str.title``.
    """
    s = _col(c)
    pieces = F.split(s, r"(?<=[^A-Za-z])")
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                                 F.lower(p.substr(F.lit(2), F.length(p))))), "")


def document_name(text) -> Column:
    """File name for a tariff document from its link text.

    Trims, deletes line breaks, turns ``/`` into a space and ``:`` into ``-``
    and appends ``.pdf``: ``Rule 1: Gas/Electric`` gives ``Rule 1- Gas Electric.pdf``.
    """
    s = F.regexp_replace(_col(text), r"^\s+|\s+$|[\r\n]", "")
    s = F.translate(s, "/:", " -")
    return F.concat(s, F.lit(".pdf"))


def row_document_name(first, last) -> Column:
    """File name for a document that fills a table row: ``E-1`` and ``Residential`` give ``E-1 - Residential.pdf``.

    Only the last cell is cleaned as in ``document_name``.
    """
    return F.concat(_col(first), F.lit(" - "), document_name(last))


def decimal_cell(c, dtype: str = PRICE) -> Column:
    """Decimal from a cell with thousands commas removed; NULL when it is not a number."""
    s = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(s.rlike(r"\d"), s.try_cast(dtype))
