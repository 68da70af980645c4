"""HTML decoder: turns stored pages and spot reports into element rows, on the executors.

``html_nodes`` runs a small lenient tree builder over Python's ``html.parser``
inside ``mapInArrow``, one Arrow batch of documents at a time, and emits one
row per element in document order::

    pos, end_pos, parent_pos, row_pos, tag, attrs, text

``pos`` numbers elements from 1 in the order their start tags appear;
``end_pos`` is the last element inside (containment is
``pos < x.pos <= end_pos``); ``row_pos`` is the enclosing ``tr``; ``text`` is
all text inside the element with character references decoded.  Script and
style bodies are not text and hold no elements, so a ``</p>`` inside a script
changes nothing.  Unclosed cells, rows, list items, paragraphs and links are
closed where the next one starts, so an unclosed tag never hides later
elements.

Everything after tokenising -- selecting elements, assembling rows, naming
columns, following links -- is done with Spark expressions, joins and windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from enermart.sources.pieces import in_pieces

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
# Elements whose content has rules of its own; markup in them may be text.
OWN_RULES = RAW_TEXT | frozenset("title textarea xmp iframe noembed noframes noscript plaintext".split())
# Plain markup: an end tag, a start tag with quoted attributes only, or text.
PLAIN = re.compile(r'</([a-zA-Z][a-zA-Z0-9]*)>|<([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z][a-zA-Z0-9-]*="[^"&<>]*")*)>|([^<]+)')
PLAIN_ATTRIBUTE = re.compile(r' ([a-zA-Z0-9-]+)="([^"]*)"')
# Start tag -> open elements it closes implicitly, and the elements that stop the search.
IMPLICIT_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "li", "body"}),
    "a": ({"a"}, set()),
    "option": ({"option"}, {"select"}),
}

NODE_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("parent_pos", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
]


class _TreeBuilder(HTMLParser):
    """Collects elements with their extent and inner text; tolerant of broken markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[list] = []
        self.stack: list[list] = []
        self.chunks: list[str] = []

    # node layout: [pos, end_pos, parent_pos, row_pos, tag, attrs, first_chunk, text]
    def _close_top(self) -> None:
        node = self.stack.pop()
        node[1] = len(self.nodes)
        node[7] = "".join(self.chunks[node[6]:])

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            self._close_top()

    def handle_starttag(self, tag, attrs):
        rule = IMPLICIT_CLOSE.get(tag)
        if rule:
            closes, stops = rule
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][4]
                if t in stops:
                    break
                if t in closes:
                    self._close_to(i)
                    break
        parent = self.stack[-1][0] if self.stack else None
        row = None
        if self.stack and tag != "tr":
            row = parent if self.stack[-1][4] == "tr" else self.stack[-1][3]
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = v if v is not None else ""
        node = [len(self.nodes) + 1, None, parent, row, tag, amap, len(self.chunks), None]
        self.nodes.append(node)
        if tag in VOID:
            node[1] = node[0]
            node[7] = ""
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1][4] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][4] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1][4] in RAW_TEXT:
            return
        self.chunks.append(data)

    def parse_html_declaration(self, i):
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # a marked section of an unknown kind, such as <![foo[x]]>, is skipped
            return self.rawdata.find(">", i) + 1 or -1

    def feed_document(self, html: str) -> None:
        """Read a whole document: plain markup by one expression, the rest from the first other piece on by the parser."""
        at, end = 0, len(html)
        while at < end:
            found = PLAIN.match(html, at)
            if not found:
                break
            closed, opened, attrs, text = found.groups()
            after = found.end()
            if text is not None:
                self.handle_data(unescape(text) if "&" in text else text)
            elif closed:
                self.handle_endtag(closed.lower())
            else:
                tag = opened.lower()
                if tag in OWN_RULES:
                    after = _end_of_own_text(html, tag, after)
                    if after is None:
                        break
                self.handle_starttag(tag, [(k.lower(), v) for k, v in PLAIN_ATTRIBUTE.findall(attrs)] if attrs else ())
                if tag in OWN_RULES:
                    self.handle_data(html[found.end():after])
            at = after
        if at < end:
            self.feed(html[at:])

    def finish(self) -> list[list]:
        self.close()
        self._close_to(0)
        return self.nodes


def _end_of_own_text(html: str, tag: str, start: int) -> int | None:
    """Where the text of a script, style or title ends, if that is plain to see."""
    end = html.find(f"</{tag}>", start)
    text = html[start:end].lower()
    if end < 0 or tag not in ("script", "style", "title") or f"</{tag}" in text or "<!--" in text:
        return None
    return None if tag == "title" and ("<" in text or "&" in text) else end


def parse_nodes(html: str | None) -> list[list]:
    """Element rows of one document (``pos, end_pos, parent_pos, row_pos, tag, attrs, _, text``)."""
    builder = _TreeBuilder()
    if html:
        builder.feed_document(html)
    return builder.finish()


def _elements(batches: Iterator[pa.RecordBatch], keys: Sequence[str], html_col: str) -> Iterator[tuple]:
    for batch in batches:
        for i, html in enumerate(batch.column(html_col)):
            html = html.as_py()
            if isinstance(html, (bytes, bytearray)):
                html = bytes(html).decode("utf-8", errors="replace")
            key = [batch.column(k)[i].as_py() for k in keys]
            for pos, end_pos, parent_pos, row_pos, tag, attrs, _, text in parse_nodes(html):
                yield (*key, pos, end_pos, parent_pos, row_pos, tag, list(attrs.items()), text)


def html_nodes(df: DataFrame, keys: Sequence[str], html_col: str, *, partition_by: str | None = None,
               persist: bool = True) -> DataFrame:
    """One row per element of the HTML in ``html_col`` (string or UTF-8 bytes), keyed by ``keys``.

    Runs on the executors in Arrow batches; no document passes through the
    Spark driver.  Jobs read the elements in several branches (headers, rows,
    labels); Catalyst cannot share a Python stage between branches, so the
    decoded elements are persisted (memory, spilling to disk) and each document
    is parsed once.  A lost cached block is rebuilt from its input split.
    ``partition_by`` hash-partitions the elements by document first, so later
    per-document aggregates and windows need no further shuffle.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType([*key_fields, *NODE_FIELDS])
    arrow_schema = pa.schema([
        *[pa.field(f.name, _arrow_type(f.dataType)) for f in key_fields],
        pa.field("pos", pa.int32()), pa.field("end_pos", pa.int32()), pa.field("parent_pos", pa.int32()),
        pa.field("row_pos", pa.int32()), pa.field("tag", pa.string()),
        pa.field("attrs", pa.map_(pa.string(), pa.string())), pa.field("text", pa.string()),
    ])
    src = df.select(*keys, html_col)

    def decode(batches):
        return in_pieces(_elements(batches, keys, html_col), arrow_schema)

    out = src.mapInArrow(decode, out_schema)
    if partition_by:
        out = out.repartition(partition_by)
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.DateType):
        return pa.date32()
    if isinstance(dtype, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    raise TypeError(f"unsupported key type {dtype}")
