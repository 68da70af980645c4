"""Tariff documents of utility sites whose books are laid out in other ways than ``sites.tariff_manifest`` expects.

A utility's start page leads to listings, one or more for each book and category, and a listing
names the documents.  ``LISTINGS`` says, for each layout, how to find both.  The rules are rows of a
small table; Spark carries them out for all sites together, with joins on document order: "the next
element after this text" and "inside this element".  Texts match from their beginning, in any case.

Layouts:

* ``panels``: after a heading, the next panel names the address of its content, a table with one document a row.
* ``sections``: under a book's heading, links lead to pages whose links are all documents.
* ``divided rates``: links to pages that keep their documents in the first divided part.
* ``divided statements``, ``divided rules``: the start page is such a page itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enermart.functions.text import document_name, row_document_name
from enermart.plans.sites import page_nodes, resolve_url, site_root

STATEMENTS, RATES, RULES = "Preliminary Statements", "Rates-Schedules", "Rules"
PANEL_CLASS, DIVIDED_CLASS = "tariff-contents contents", "sce-hr-divider"


class Listing(NamedTuple):
    """How to get from a start page to the listings of one category."""

    layout: str
    book: str
    category: str
    #: The search begins after the first element with this text; with none, at the top.
    section: str
    #: Text of the element that leads on; with none, the start page is the listing.
    text: str
    #: What leads on: the ``link`` with that text, all links ``inside`` the element, or the next ``panel``.
    by: str
    #: What holds the documents: every ``link``, table ``row``, or link in the ``divided`` part.
    documents: str


LISTINGS = [
    *[Listing("panels", book, category, "", f"{book} {text}", "panel", "row") for book in ("Electric", "Gas")
      for category, text in ((STATEMENTS, "Preliminary Statements"), (RATES, "Rate Schedules"), (RULES, "Rules"))],
    *[Listing("sections", book, category, f"{book} Tariff Book", text, by, "link") for book in ("Electric", "Gas")
      for category, text, by in ((STATEMENTS, "Preliminary Statement", "link"), (RATES, "Schedule Of Rates", "inside"), (RULES, f"{book} Rules", "link"))],
    Listing("divided statements", "Electric", STATEMENTS, "", "", "page", "divided"),
    *[Listing("divided rates", "Electric", RATES, "", text, "link", "divided")
      for text in ("Residential Rates", "General Service/Industrial Rates", "Agricultural and Pumping Rates",
                   "Street and Area Lighting/Traffic Control Rates", "Other Rates")],
    Listing("divided rules", "Electric", RULES, "", "", "page", "divided"),
]
RULE = ["book", "category", "section", "by", "documents"]


def _first(found: Column) -> Column:
    """Position and end of the first match; of elements around the same text, the innermost."""
    return F.min(F.when(found, F.struct("end_pos", (-F.col("pos")).alias("back"))))


def _begins(prefix: str) -> Column:
    return F.startswith(F.lower(F.ltrim("text")), F.lower(prefix))


def listing_pages(nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """The addresses of all listings: ``site``, the rule's columns and the ``listing`` URL.

    nodes: elements of all stored pages.  seeds: ``url`` and ``layout`` of each start page.
    """
    rules = nodes.sparkSession.createDataFrame(LISTINGS).withColumnRenamed("text", "wanted")
    start = F.broadcast(rules).join(seeds.withColumnRenamed("url", "start"), "layout")  # a few rules for each start page
    at = ["start", "wanted", *RULE]
    own = start.where("by = 'page'").select(*at, F.col("start").alias("listing"))
    seen = start.where("by != 'page'").join(nodes.withColumnRenamed("url", "start"), "start")

    headings = seen.where("section != ''").groupBy(*at).agg(_first(_begins("section")).alias("heading"))
    after = seen.join(headings, at, "left").where((F.col("section") == "") | (F.col("pos") > -F.col("heading.back")))
    lead = _begins("wanted") & ((F.col("by") != "link") | (F.col("tag") == "a"))
    leads = after.groupBy(*at).agg(_first(lead).alias("lead")).where("lead is not null")
    begin, end = -F.col("lead.back"), F.col("lead.end_pos")

    met = seen.join(leads, at)
    href, data = F.col("attrs")["href"], F.col("attrs")["data"]
    links = met.where((F.col("tag") == "a") & href.isNotNull() & F.when(F.col("by") == "link", F.col("pos") == begin)
                      .otherwise((F.col("by") == "inside") & F.col("pos").between(begin, end)))
    panels = met.where((F.col("by") == "panel") & (F.col("attrs")["class"] == PANEL_CLASS) & (F.col("pos") > begin))
    panels = panels.groupBy(*at).agg(F.min_by(data, "pos").alias("to"))
    found = links.select(*at, href.alias("to")).union(panels).select(*at, resolve_url("start", "to").alias("listing"))
    return own.union(found).select(site_root("start").alias("site"), *RULE, "listing").distinct()


def listed_documents(nodes: DataFrame, listings: DataFrame) -> DataFrame:
    """Every document of every stored listing, in order: ``site``, ``book``, ``category``, ``name``, ``url``, ``place``."""
    at = ["site", "book", "category", "documents", "listing"]
    seen = listings.select(*at).distinct().join(nodes.withColumnRenamed("url", "listing"), "listing")
    holder = F.when(F.col("documents") == "row", F.col("tag") == "tbody").otherwise(F.col("attrs")["class"] == DIVIDED_CLASS)
    holders = seen.where("documents != 'link'").groupBy(*at).agg(F.min(F.when(holder, F.struct("pos", "end_pos"))).alias("holder"))
    inside = seen.join(holders, at, "left").where((F.col("documents") == "link") | ((F.col("pos") > F.col("holder.pos")) & (F.col("pos") <= F.col("holder.end_pos"))))

    link = (F.col("tag") == "a") & F.col("attrs")["href"].isNotNull()
    links = inside.where(link & (F.col("documents") != "row")).select(*at, "pos", document_name("text").alias("name"), F.col("attrs")["href"].alias("href"))
    cell = F.when(F.col("tag") == "td", F.col("text"))
    rows = inside.where("documents = 'row' and row_pos is not null").groupBy(*at, F.col("row_pos").alias("pos")).agg(
        F.min_by(cell, F.when(cell.isNotNull(), F.col("pos"))).alias("first"), F.max_by(cell, F.when(cell.isNotNull(), F.col("pos"))).alias("last"),
        F.min_by(F.col("attrs")["href"], F.when(link, F.col("pos"))).alias("href"))
    rows = rows.where("href is not null").select(*at, "pos", row_document_name("first", "last").alias("name"), "href")
    base = F.when(F.col("documents") == "link", F.col("listing")).otherwise(F.concat("site", F.lit("/")))
    return links.union(rows).select("site", "book", "category", "name", resolve_url(base, "href").alias("url"), F.struct("listing", "pos").alias("place"))


def layout_manifest(pages: DataFrame, seeds: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    """The documents of all books, each once for a path, and the listings that were never stored.

    The first has ``site``, ``book``, ``category``, ``name``, ``url`` and ``path``; of documents with one path, the last
    wins.  The second is for the load audit: ``feed``, ``day`` (none), ``outcome``, ``reason`` and ``rows``.
    """
    nodes = page_nodes(pages).drop("page_id")
    listings = listing_pages(nodes, seeds).persist()  # a few rows for each site, read by several branches
    path = F.concat_ws("/", F.concat_ws(" ", "book", F.lit(month)), "category", "name")
    last = listed_documents(nodes, listings).withColumn("path", path).groupBy("site", "path").agg(F.max_by(F.struct("book", "category", "name", "url"), "place").alias("w"))
    missing = listings.where("listing is not null").join(pages.select(F.col("url").alias("listing")), "listing", "left_anti")
    missing = missing.select("listing").distinct().select(
        F.lit("tariff_pages").alias("feed"), F.lit(None).cast("date").alias("day"), F.lit("missing").alias("outcome"),
        F.concat(F.lit("page never stored: "), "listing").alias("reason"), F.lit(1).cast("bigint").alias("rows"))
    return last.select("site", "w.*", "path"), missing
