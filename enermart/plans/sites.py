"""Jobs over stored web pages: links, form fields, reachability and document manifests.

Pages are decoded once into element rows (``enermart.sources.html``).  A link
is an ``a`` element with an ``href``; its URL is resolved against the page URL
after spaces become ``%20``.  Manifests walk fixed paths through stored pages
with equi-joins on URL: a link to a page that was never stored simply finds no
partner and is reported by ``broken_links``.
"""

from __future__ import annotations

from itertools import count

from urllib.parse import unquote, urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enermart.functions.dates import short_label
from enermart.functions.text import document_name
from enermart.session import checkpoint_dir
from enermart.sources.html import html_nodes
from enermart.sources.tables import site_pages, spread_by

TARIFF_SEED_TEXT = "Tariffs -- Gas Rate Schedules and Associated Rules"
# Link text prefix on a tariff book page -> category folder of its documents.
TARIFF_CATEGORIES = [("Preliminary Statement", "Preliminary Statements"),
                     ("Rate Schedules", "Rates-Schedules"),
                     ("Rules", "Rules")]
TARIFF_BOOK = "Gas"


def _resolved(base: str | None, href: str | None) -> str | None:
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href.replace(" ", "%20"))
    except ValueError:  # a malformed address, such as an unclosed bracket in the host
        return None


@F.pandas_udf(T.StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """RFC 3986 reference resolution (``urljoin``) after spaces in the reference become ``%20``.

    A reference that is no valid address gives null.
    """
    return pd.Series(map(_resolved, base, href), dtype=object)


@F.pandas_udf(T.StringType())
def percent_decode(s: pd.Series) -> pd.Series:
    return pd.Series([None if x is None else unquote(x) for x in s], dtype=object)


def site_root(url_col) -> F.Column:
    """``scheme://host`` of an absolute URL."""
    return F.regexp_extract(F.col(url_col) if isinstance(url_col, str) else url_col, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def without_fragment(url) -> F.Column:
    return F.regexp_replace(url, "#.*$", "")


def page_nodes(pages: DataFrame) -> DataFrame:
    """Element rows of every stored page, keyed by page_id and url."""
    return html_nodes(spread_by(pages.select("page_id", "url", "html"), "page_id"), ["page_id", "url"], "html")


def links(nodes: DataFrame) -> DataFrame:
    """Every link of every page in document order: page_id, pos (from 1), node_pos, text, href, url."""
    a = nodes.filter((F.col("tag") == "a") & F.col("attrs")["href"].isNotNull())
    w = Window.partitionBy("page_id").orderBy("pos")
    return a.select("page_id", F.row_number().over(w).cast("int").alias("pos"),
                    F.col("pos").alias("node_pos"), F.col("end_pos").alias("node_end"),
                    "text", F.col("attrs")["href"].alias("href"),
                    resolve_url(F.col("url"), F.col("attrs")["href"]).alias("url"),
                    F.col("url").alias("page_url"))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link of every stored page with its text, resolved URL and document order."""
    return links(page_nodes(site_pages(spark, folder))).select("page_id", "pos", "text", "href", "url")


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Internal links whose target page (fragment removed) was never stored."""
    return unstored_targets(site_pages(spark, folder)).select("page_id", "pos", "url")


def unstored_targets(pages: DataFrame) -> DataFrame:
    """Internal links to pages that are not among ``pages``, with the ``target`` they miss."""
    lk = links(page_nodes(pages))
    target = without_fragment(F.col("url"))
    internal = lk.filter((site_root("url") == site_root("page_url"))
                         & (target.endswith(".html") | target.endswith("/")))
    stored = pages.select(F.col("url").alias("target"))
    return (internal.withColumn("target", target)
            .join(stored, "target", "left_anti")
            .select("page_id", "pos", "url", "target"))


def page_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Hidden form inputs per page as name/value pairs; the last input of a name wins."""
    nodes = page_nodes(site_pages(spark, folder))
    hidden = nodes.filter((F.col("tag") == "input") & (F.lower(F.col("attrs")["type"]) == "hidden")
                          & F.col("attrs")["name"].isNotNull())
    return (hidden.groupBy("page_id", F.col("attrs")["name"].alias("name"))
            .agg(F.max_by(F.coalesce(F.col("attrs")["value"], F.lit("")), F.col("pos")).alias("value"),
                 F.count(F.lit(1)).cast("int").alias("occurrences")))


def link_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges from a page to each stored page one of its links points at."""
    lk = links(page_nodes(pages)).select(F.col("page_id").alias("src"),
                                          without_fragment(F.col("url")).alias("target"))
    stored = pages.select(F.col("page_id").alias("dst"), F.col("url").alias("target"))
    return lk.join(stored, "target").select("src", "dst").distinct()


def reachable_pages(pages: DataFrame) -> DataFrame:
    """Breadth-first search from every home page (``scheme://host/``) over stored links.

    Each round joins the frontier with the edges and anti-joins what was
    already reached; the loop stops when a round finds nothing new.  The
    reached set is checkpointed every few rounds to the shared checkpoint
    folder so lineage stays short and a lost executor recomputes little.
    """
    spark = pages.sparkSession
    edges = link_edges(pages).persist()
    homes = pages.filter(F.col("url") == F.concat(site_root("url"), F.lit("/")))
    reached = homes.select(F.col("page_id").alias("home_page_id"), "page_id", F.lit(0).alias("hops"))
    frontier = reached
    spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    steps = []
    for hop in count(1):
        step = (frontier.join(edges, frontier.page_id == edges.src)
                .select("home_page_id", F.col("dst").alias("page_id")).distinct()
                .join(reached.select("home_page_id", "page_id"), ["home_page_id", "page_id"], "left_anti")
                .withColumn("hops", F.lit(hop))
                .persist())
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        if hop % 4 == 0:
            reached = reached.checkpoint()
        steps.append(step)
        frontier = step
    reached = reached.checkpoint()
    for held in (edges, *steps):
        held.unpersist()
    return reached.select("home_page_id", "page_id", F.col("hops").cast("int").alias("hops"))


def site_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Pages reachable from each site's home page, with the fewest hops."""
    return reachable_pages(site_pages(spark, folder))


def calendar_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """For each regulator calendar page, its first link whose text is exactly ``PDF`` and the file path."""
    pages = site_pages(spark, folder).filter(F.col("url").contains("/calendar?date="))
    nodes = page_nodes(pages)
    pdf = (nodes.filter((F.col("tag") == "a") & F.col("attrs")["href"].isNotNull() & (F.col("text") == "PDF"))
           .groupBy("page_id", "url").agg(F.min_by(F.col("attrs")["href"], F.col("pos")).alias("href")))
    day = F.try_to_date(F.regexp_extract("url", r"date=(\d{1,2}/\d{1,2}/\d{2})", 1), "MM/dd/yy")
    return pdf.select(
        "page_id", day.alias("page_date"),
        F.concat(site_root("url"), F.col("href")).alias("url"),
        F.concat(F.year(day).cast("string"), F.lit(" Daily Calendar/"), short_label(day), F.lit(".pdf"))
        .alias("path"))


def exchange_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """For each exchange market-data page: futures report link, its file name, spec and node-list links."""
    pages = site_pages(spark, folder).filter(F.col("url").endswith("/market-data") & (F.col("http_status") == 200))
    lk = links(page_nodes(pages))
    firsts = lk.groupBy("page_id").agg(
        F.min_by(F.when(F.lower("href").contains("futures"), F.col("url")),
                 F.when(F.lower("href").contains("futures"), F.col("pos"))).alias("futures_url"),
        F.min_by(F.when(F.col("text").contains("Contract Specification"), F.col("url")),
                 F.when(F.col("text").contains("Contract Specification"), F.col("pos"))).alias("spec_url"),
        F.min_by(F.when(F.col("text").contains("Contract & Node List"), F.col("url")),
                 F.when(F.col("text").contains("Contract & Node List"), F.col("pos"))).alias("node_list_url"))
    out = pages.select("page_id").join(firsts, "page_id", "left")
    name = percent_decode(F.element_at(F.split(F.regexp_replace("futures_url", r"[?#].*$", ""), "/"), -1))
    return out.select("page_id", "futures_url", name.alias("file_name"), "spec_url", "node_list_url")


def listing_links(nodes: DataFrame) -> DataFrame:
    """Links inside the first ``ul`` after the first ``i`` element of each page, in order."""
    first_i = (nodes.filter(F.col("tag") == "i").groupBy("page_id").agg(F.min("pos").alias("i_pos")))
    uls = (nodes.filter(F.col("tag") == "ul").join(first_i, "page_id")
           .filter(F.col("pos") > F.col("i_pos"))
           .groupBy("page_id").agg(F.min_by(F.struct("pos", "end_pos"), F.col("pos")).alias("ul")))
    lk = links(nodes)
    inside = lk.join(uls, "page_id").filter((F.col("node_pos") > F.col("ul.pos"))
                                           & (F.col("node_pos") <= F.col("ul.end_pos")))
    w = Window.partitionBy("page_id").orderBy("node_pos")
    return inside.select("page_id", F.row_number().over(w).cast("int").alias("pos"), "text", "href",
                         "page_url")


def tariff_document_names(spark: SparkSession, folder: str) -> DataFrame:
    """File names of the entries of every tariff listing page."""
    pages = site_pages(spark, folder).filter(F.col("url").contains("/tariffs/") & F.col("url").endswith(".html"))
    entries = listing_links(page_nodes(pages))
    return entries.select("page_id", "pos", "text", document_name(F.col("text")).alias("name"))


def tariff_manifest_for(pages: DataFrame, month: str | F.Column) -> DataFrame:
    """Tariff documents of every utility site: seed page -> book page -> category listing -> documents."""
    nodes = page_nodes(pages).persist()
    lk = links(nodes)
    stored = pages.select(F.col("page_id").alias("target_id"), F.col("url").alias("target_url"))
    seeds = (lk.filter((F.col("page_url") == F.concat(site_root("page_url"), F.lit("/")))
                       & F.lower(F.trim("text")).startswith(TARIFF_SEED_TEXT.lower()))
             .groupBy("page_id", "page_url").agg(F.min_by("url", "pos").alias("book_url")))
    books = (seeds.join(stored, seeds.book_url == stored.target_url)
             .select(F.col("page_url").alias("site"), F.col("target_id").alias("book_id")))
    cats = F.create_map(*[x for prefix, name in TARIFF_CATEGORIES for x in (F.lit(prefix.lower()), F.lit(name))])
    prefix = F.coalesce(*[F.when(F.lower(F.trim("text")).startswith(p.lower()), F.lit(p.lower()))
                          for p, _ in TARIFF_CATEGORIES])
    cat_links = (lk.withColumn("prefix", prefix).filter(F.col("prefix").isNotNull())
                 .groupBy("page_id", "prefix").agg(F.min_by("url", "pos").alias("listing_url")))
    listings = (books.join(cat_links, books.book_id == cat_links.page_id)
                .select("site", cats[F.col("prefix")].alias("category"), "listing_url")
                .join(stored, F.col("listing_url") == F.col("target_url"))
                .select("site", "category", F.col("target_id").alias("page_id")))
    entries = listing_links(nodes).join(listings, "page_id")
    base = F.concat(site_root("site"), F.lit("/tariffs/"))
    named = entries.select("site", "category", "pos", "page_id",
                           document_name(F.col("text")).alias("name"),
                           resolve_url(base, F.col("href")).alias("url"))
    month_col = month if isinstance(month, F.Column) else F.lit(month)
    path = F.concat_ws("/", F.concat(F.lit(TARIFF_BOOK + " "), month_col), F.col("category"), F.col("name"))
    out = (named.withColumn("path", path)
           .groupBy("path", "site")
           .agg(F.max_by(F.struct("category", "name", "url"), F.struct("page_id", "pos")).alias("w"))
           .select("site", F.col("w.category").alias("category"), F.col("w.name").alias("name"),
                   F.col("w.url").alias("url"), "path"))
    return out


def latest_fetch_month(pages: DataFrame) -> str | None:
    """``yyyy-MM`` of the most recent fetch, the month a manifest is filed under by default."""
    row = pages.agg(F.date_format(F.max("fetched_at"), "yyyy-MM").alias("m")).first()
    return row["m"] if row else None


def tariff_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Tariff manifest of every stored utility site, filed under the month of the latest fetch."""
    pages = site_pages(spark, folder)
    return tariff_manifest_for(pages, latest_fetch_month(pages))
