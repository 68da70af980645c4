"""Decoder for positioned text extracted from settlement PDFs (pdf2xml layout).

A document is ``<pdf2xml><page number=..><text top=.. left=.. font=..>cell</text>
...</page>...</pdf2xml>``.  ``from_xml`` parses it JVM-side into pages of text
fragments in document order; bold or italic wrappers around a cell are read
through declared child fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PDF_XML_SCHEMA = ("page array<struct<_number:int, text:array<struct<_top:int, _left:int, _font:string, "
                  "_VALUE:string, b:string, i:string>>>>")


def pdf_pages(content: Column) -> Column:
    """Array of pages, each with its fragments, from the raw document bytes."""
    return F.from_xml(content.cast("string"), PDF_XML_SCHEMA, {"mode": "PERMISSIVE"})["page"]


def _fragment(t: Column) -> Column:
    return F.trim(F.coalesce(t["_VALUE"], t["b"], t["i"], F.lit("")))


def all_texts(pages: Column) -> Column:
    """Every fragment of a document in order as ``struct(font, text)``."""
    return F.flatten(F.transform(pages, lambda p: F.transform(
        p["text"], lambda t: F.struct(t["_font"].alias("font"), _fragment(t).alias("text")))))


def fragments(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per text fragment: ``keep`` columns plus page, pos (document order), top, font, text.

    ``docs`` must hold a ``pages`` column from :func:`pdf_pages`.
    """
    # The outer forms keep Catalyst from inferring a non-empty-array filter and
    # pushing it below the projection, which would parse each document again.
    pages = docs.select(*keep, F.posexplode_outer("pages").alias("page_idx", "pg"))
    texts = (pages.select(*keep, F.col("pg._number").alias("page"), "page_idx",
                          F.posexplode_outer("pg.text").alias("t_idx", "t"))
             .filter(F.col("t").isNotNull()))
    return texts.select(
        *keep, "page",
        F.struct("page_idx", "t_idx").alias("pos"),
        F.col("t._top").alias("top"), F.col("t._font").alias("font"),
        _fragment(F.col("t")).alias("text"))
