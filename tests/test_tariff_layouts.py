"""Tariff books on made-up pages of each layout."""

from __future__ import annotations

import datetime as dt

from enermart.plans.tariff_layouts import layout_manifest

ONE, TWO, THREE = "https://one.test", "https://two.test", "https://three.test"


def _manifest(spark, pages: dict[str, str], seeds: dict[str, str]):
    rows = [(k, url, dt.datetime(2018, 12, 16), 200, html) for k, (url, html) in enumerate(pages.items())]
    stored = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string")
    found, missing = layout_manifest(stored, spark.createDataFrame(list(seeds.items()), "url string, layout string"), "2018-12")
    return sorted((r["path"], r["url"]) for r in found.collect()), sorted(r["reason"] for r in missing.collect())


def test_panels_hold_tables(spark):
    panel = lambda title, data: f'<div><h3>{title}</h3><p>text</p><div class="tariff-contents contents" data="{data}"></div></div>'
    table = ('<a href="/no">no</a><table><thead><tr><td>ID<td>Name</thead><tbody><tr><td>E-1</td><td><a href="docs/a b.pdf">x</a><a href="/second">y</a></td><td> Homes:\n new/old </td></tr>'
             '<tr><td>E-2<td>no link</tr></tbody></table><table><tbody><tr><td><a href="/late">late</a></td></tr></tbody></table>')
    pages = {f"{ONE}/start": panel("electric rate schedules", "/part?x=1") + panel("Electric Rules", "/gone") + panel("Gas Rules", "/part?x=2"), f"{ONE}/part?x=1": table, f"{ONE}/part?x=2": table}
    found, missing = _manifest(spark, pages, {f"{ONE}/start": "panels"})
    assert found == [("Electric 2018-12/Rates-Schedules/E-1 - Homes- new old.pdf", f"{ONE}/docs/a%20b.pdf"),
                     ("Gas 2018-12/Rules/E-1 - Homes- new old.pdf", f"{ONE}/docs/a%20b.pdf")]
    assert missing == [f"page never stored: {ONE}/gone"]


def test_sections_follow_the_heading_of_their_book(spark):
    book = lambda kind, to: (f"<h2>{kind} Tariff Book</h2><p><a href='{to}/s/'>Preliminary Statement</a></p><ul><li>Schedule of Rates <a href='{to}/r1/'>homes</a> <a href='{to}/r2/'>farms</a></li></ul>"
                             f"<a href='{to}/u/'>{kind} Rules</a>")
    listing = "<a href='1.pdf'>One</a><div><a name='x'>no document</a><a href='2.pdf'>Two</a></div>"
    pages = {f"{TWO}/": "<p><a href='/old'>Preliminary Statement</a></p>" + book("Electric", "/e") + book("Gas", "/g"), f"{TWO}/e/s/": listing, f"{TWO}/e/r1/": listing, f"{TWO}/e/r2/": "<a href='3.pdf'>Two</a>",
             f"{TWO}/g/u/": listing, f"{TWO}/old": listing}
    found, missing = _manifest(spark, pages, {f"{TWO}/": "sections"})
    assert found == [
        ("Electric 2018-12/Preliminary Statements/One.pdf", f"{TWO}/e/s/1.pdf"), ("Electric 2018-12/Preliminary Statements/Two.pdf", f"{TWO}/e/s/2.pdf"),
        ("Electric 2018-12/Rates-Schedules/One.pdf", f"{TWO}/e/r1/1.pdf"), ("Electric 2018-12/Rates-Schedules/Two.pdf", f"{TWO}/e/r2/3.pdf"),
        ("Gas 2018-12/Rules/One.pdf", f"{TWO}/g/u/1.pdf"), ("Gas 2018-12/Rules/Two.pdf", f"{TWO}/g/u/2.pdf")]
    assert missing == [f"page never stored: {TWO}{p}" for p in ("/e/u/", "/g/r1/", "/g/r2/", "/g/s/")]


def test_divided_pages(spark):
    listing = lambda name: f"<a href='/menu'>Menu</a><div class='sce-hr-divider'><a href='d/{name}.pdf'>{name}</a></div><div class='sce-hr-divider'><a href='/x'>later</a></div>"
    pages = {f"{THREE}/statements": listing("S"), f"{THREE}/rules": listing("R"), f"{THREE}/rates": "<a href='/homes'>Residential Rates</a><a href='http://[bad'>Other Rates</a>", f"{THREE}/homes": listing("H")}
    found, missing = _manifest(spark, pages, {f"{THREE}/{name}": f"divided {name}" for name in ("statements", "rules", "rates")})
    assert found == [("Electric 2018-12/Preliminary Statements/S.pdf", f"{THREE}/d/S.pdf"), ("Electric 2018-12/Rates-Schedules/H.pdf", f"{THREE}/d/H.pdf"), ("Electric 2018-12/Rules/R.pdf", f"{THREE}/d/R.pdf")]
    assert missing == []
