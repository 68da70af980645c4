"""HTML decoding and the jobs built on it, on small documents written for the tests (all content invented)."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urljoin

from enermart.plans import sites, spot_gas, spot_power
from enermart.sources import html
from enermart.sources.html import parse_nodes

DOCS = ("doc_id string, source string, feed string, file_date date, captured_at timestamp_ntz, "
        "path string, content binary")


def _nodes(html):
    return [(n[4], n[0], n[1], n[7]) for n in parse_nodes(html)]


def test_script_text_and_unclosed_tags():
    html = ('<html><script>if(a<b){document.write("</p><a href=x>no</a>")}</script>'
            '<ul><li><a href="/a">One &amp; two</a><li><a href="/b">Three<li>x</ul><p>q<a href="/c">c</a>')
    nodes = parse_nodes(html)
    links = [(n[5]["href"], n[7]) for n in nodes if n[4] == "a"]
    assert links == [("/a", "One & two"), ("/b", "Three"), ("/c", "c")]
    script = [n for n in nodes if n[4] == "script"][0]
    assert script[7] == ""
    lis = [n for n in nodes if n[4] == "li"]
    assert len(lis) == 3 and all(n[1] >= n[0] for n in lis)
    ul = [n for n in nodes if n[4] == "ul"][0]
    assert all(ul[0] < n[0] <= ul[1] for n in lis)


def test_plain_markup_needs_no_parser(monkeypatch):
    plain = ('<html><head><title>Prices</title><script>var x="</p>";</script></head><TABLE class="a"><tr><td ID="b">1 &amp; 2</td>'
             '<td>3</td></tr></TABLE></html>')
    # Made-up pieces that end plain markup at different places.
    odd = ["", "a < b", "<br/>", "<td class=x>y", "<!-- <td> -->", "<title>a<b></title>", "<style>p</STYLE>", "</td >", "<a href=\"?a&amp;b\">", "&lt", "<"]
    expected = []
    for piece in odd:
        parser = html._TreeBuilder()
        parser.feed(piece + plain + piece)
        expected.append([n[:6] + n[7:] for n in parser.finish()])
    assert [[n[:6] + n[7:] for n in parse_nodes(piece + plain + piece)] for piece in odd] == expected
    monkeypatch.setattr(html.HTMLParser, "feed", None)
    assert [n[:6] + n[7:] for n in parse_nodes(plain)] == expected[0]


def test_odd_sections_are_skipped():
    for odd in ("<![foo[x]]>", "<![if !mso]>", "<!ELEMENT x>", "<![", "<!-- open"):
        assert [n[5]["href"] for n in parse_nodes(f'<a href="/a">a</a>{odd}') if n[4] == "a"] == ["/a"]
    assert [n[5]["href"] for n in parse_nodes('<p><![foo[x]]><a href="/b">b</a>') if n[4] == "a"] == ["/b"]


def test_a_malformed_address_costs_only_its_link(spark):
    pages = _pages(spark, [(f"{SITE}/", '<![foo[x]]><a href="http://[x/">bad</a><a href="b c">good</a>')])
    found = sites.links(sites.page_nodes(pages)).orderBy("pos").collect()
    assert [(r["pos"], r["url"]) for r in found] == [(1, None), (2, f"{SITE}/b%20c")]


def test_table_cells_know_their_row():
    nodes = parse_nodes("<table><tr class=A><td>1<td>2<tr><td>3</table>")
    rows = {n[0]: n[5].get("class") for n in nodes if n[4] == "tr"}
    cells = [(n[3], n[7]) for n in nodes if n[4] == "td"]
    first, second = sorted(rows)
    assert cells == [(first, "1"), (first, "2"), (second, "3")]


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, url, dt.datetime(2018, 12, 16, 12), 200, html) for i, (url, html) in enumerate(rows)],
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string")


SITE = "https://www.example-utility.test"


def _tariff_site(spark):
    home = f'<a href="/">Home</a><a href="/tariffs/">  tariffs -- gas rate schedules and associated rules</a>'
    book = ('<p><a href="/tariffs/prelim.html">Preliminary Statement</a></p>'
            '<p><a href="/tariffs/schedules.html">RATE SCHEDULES</a></p><p><a href="/tariffs/gone.html">Rules</a></p>')
    listing = ('<ul><li><a href="/old">Before the i</a></ul><p><i>docs</i></p>'
               '<ul><li><a href="docs/a b.pdf">Rule 1: Gas/Electric\n</a>'
               '<li><a href="../up.pdf">Part 2</a><li><a href="docs/dup.pdf">Part 2</a></ul>'
               '<ul><li><a href="/after">After</a></ul>')
    return _pages(spark, [(f"{SITE}/", home), (f"{SITE}/tariffs/", book), (f"{SITE}/tariffs/prelim.html", listing),
                          (f"{SITE}/tariffs/schedules.html", listing)])


def test_tariff_manifest_walks_the_site(spark):
    pages = _tariff_site(spark)
    rows = sites.tariff_manifest_for(pages, "2018-12").orderBy("path").collect()
    got = [(r.category, r.name, r.url, r.path) for r in rows]
    assert got == [
        ("Preliminary Statements", "Part 2.pdf", f"{SITE}/tariffs/docs/dup.pdf", "Gas 2018-12/Preliminary Statements/Part 2.pdf"),
        ("Preliminary Statements", "Rule 1- Gas Electric.pdf", f"{SITE}/tariffs/docs/a%20b.pdf",
         "Gas 2018-12/Preliminary Statements/Rule 1- Gas Electric.pdf"),
        ("Rates-Schedules", "Part 2.pdf", f"{SITE}/tariffs/docs/dup.pdf", "Gas 2018-12/Rates-Schedules/Part 2.pdf"),
        ("Rates-Schedules", "Rule 1- Gas Electric.pdf", f"{SITE}/tariffs/docs/a%20b.pdf",
         "Gas 2018-12/Rates-Schedules/Rule 1- Gas Electric.pdf"),
    ]


def test_links_resolve_like_urljoin(spark):
    pages = _tariff_site(spark)
    lk = sites.links(sites.page_nodes(pages)).collect()
    assert lk
    for r in lk:
        assert r.url == urljoin(r.page_url, r.href.replace(" ", "%20"))
    listing = [r for r in lk if r.page_url.endswith("prelim.html")]
    assert [r.pos for r in listing] == list(range(1, len(listing) + 1))


def test_reachability_and_broken_links(spark, tmp_path):
    pages = _tariff_site(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    reach = {(r.page_id, r.hops) for r in sites.reachable_pages(pages).collect()}
    assert reach == {(0, 0), (1, 1), (2, 2), (3, 2)}


def test_hidden_inputs_last_wins(spark):
    html = ('<form><input type="hidden" name="__VIEWSTATE" value="a"><input type="HIDDEN" name="x">'
            '<input type="text" name="t" value="no"><input type="hidden" name="__VIEWSTATE" value="b"></form>')
    pages = _pages(spark, [(f"{SITE}/f", html)])
    nodes = sites.page_nodes(pages)
    from pyspark.sql import functions as F
    hidden = nodes.filter((F.col("tag") == "input") & (F.lower(F.col("attrs")["type"]) == "hidden"))
    got = (hidden.groupBy(F.col("attrs")["name"].alias("name"))
           .agg(F.max_by(F.coalesce(F.col("attrs")["value"], F.lit("")), "pos").alias("v"), F.count("*").alias("n"))
           .orderBy("name").collect())
    assert [(r.name, r.v, r.n) for r in got] == [("__VIEWSTATE", "b", 2), ("x", "", 1)]


# --- gas spot reports ------------------------------------------------------------

def _gas_html(trade, flow, hubs, layout="A", national="3.250"):
    label, value = ("NOTE_2", "NOTE_3") if layout == "A" else ("NOTE_1", "NOTE_2")
    rows = "".join(
        f'<tr><td class="ROW_1">{i}</td><td class="ROW_1">{h}</td><td class="ROW_1">{m}</td><td class="ROW_1">x</td>'
        f'<td class="ROW_1">y</td><td class="ROW_1">{v}</td><td class="ROW_1">5</td></tr>' for i, h, m, v in hubs)
    return ('<html><script>var s="</p>";</script><table><tr><td class="TITLE_1">Survey ($/MMBtu)</td></tr>'
            f'<tr><td class="{label}">NATIONAL AVERAGE PRICE: {national}</td></tr>'
            f'<tr><td class="{label}">Trade date:</td><td class="{value}">{trade}</td></tr>'
            f'<tr><td class="{label}">Flow date(s):</td><td class="{value}">{flow}</td></tr>'
            '<tr class="COLUMNHEAD"><td>ID</td><td>Hub</td><td>Midpoint</td><td>Absolute</td><td>Common</td>'
            '<td>Vol.</td><td>Deals</td></tr><tr class="UNDERLINE"><td>East-Texas </td></tr>'
            f'{rows}</table></html>')


HUBS = [("IG1", "Miller&#39;s Point", "3.1", "120"), ("IG2", "Oxbow", "N.A.", "30r"), ("IG3", "Alder", "--", "--"),
        ("", "Regional average", "3.0", "")]


def _gas_docs(spark, reports):
    rows = []
    for k, (day, trade, flow, layout) in enumerate(reports):
        html = _gas_html(trade, flow, HUBS, layout)
        rows.append((f"g{k}", "S1", "gas_spot_html", day, dt.datetime.combine(day, dt.time(17, 3)),
                     f"S1/gas_spot_html/{day:%Y}/x/Gas {day}.html", bytearray(html.encode())))
    return spark.createDataFrame(rows, DOCS)


HOLIDAY_WEEK = [(dt.date(2016, 11, 23), "23-Nov", "24-Nov", "A"), (dt.date(2016, 11, 24), "23-Nov", "24-Nov", "A"),
                (dt.date(2016, 11, 25), "11/23", "24-Nov", "B"), (dt.date(2016, 11, 28), "28-Nov", "29-Nov", "B")]


def test_gas_rows_and_national(spark):
    docs = _gas_docs(spark, HOLIDAY_WEEK[:1])
    rows = spot_gas.table_rows(spot_gas.gas_reports(docs))
    quotes = spot_gas.hub_rows(rows).orderBy("pos").collect()
    assert [(q.pos, q.region, q.hub_id, q.hub) for q in quotes] == [
        (1, "East-Texas", "IG1", "Miller's Point"), (2, "East-Texas", "IG2", "Oxbow"), (3, "East-Texas", "IG3", "Alder")]
    assert [q.midpoint for q in quotes][1:] == [None, None]
    assert [None if q.volume is None else float(q.volume) for q in quotes] == [120.0, 30.0, None]
    national = spot_gas.national_rows(spot_gas.report_headers(rows), spot_gas.hub_rows(rows)).collect()[0]
    assert (national.hub, float(national.volume), float(national.midpoint)) == ("National", 150.0, 3.25)


def test_holiday_week_slots_and_loaded_days(spark):
    docs = _gas_docs(spark, HOLIDAY_WEEK)
    headers = spot_gas.report_headers(spot_gas.table_rows(spot_gas.gas_reports(docs)))
    slots = {r.file_date.day: (r.flow_date.day, r.slot_date.day, r.holiday)
             for r in spot_gas.flow_slots(headers).collect()}
    assert slots == {23: (24, 24, True), 24: (24, 25, True), 25: (24, 28, False), 28: (29, 29, None)}
    loaded = spot_gas.gas_daily(docs).filter("hub = 'National'").collect()
    assert sorted(r.flow_start_date.day for r in loaded) == [24, 25, 26, 27, 28]


def test_december_trade_in_january_file(spark):
    docs = _gas_docs(spark, [(dt.date(2019, 1, 2), "31-Dec", "01-Jan", "A"), (dt.date(2016, 3, 1), "2/29", "01-Mar", "A"),
                             (dt.date(2019, 1, 4), "04-Jan", "05-Jan", "B")])
    got = {r.file_date: (r.trade_date, r.flow_date_parsed, r.flow_date)
           for r in spot_gas.report_headers(spot_gas.table_rows(spot_gas.gas_reports(docs))).collect()}
    assert got[dt.date(2019, 1, 2)] == (dt.date(2018, 12, 31), dt.date(2019, 1, 1), dt.date(2019, 1, 1))
    assert got[dt.date(2016, 3, 1)][0] == dt.date(2016, 2, 29)
    alerts = spot_gas.header_alerts(spot_gas.report_headers(spot_gas.table_rows(spot_gas.gas_reports(docs))))
    # A Friday trade flows on Monday, so a published Saturday flow date is flagged.
    assert {(r.file_date, r.check) for r in alerts.collect()} == {(dt.date(2019, 1, 4), "flow_date")}


def test_hub_changes_between_business_days(spark):
    base = _gas_html("07-Jan", "08-Jan", HUBS[:2])
    later = _gas_html("08-Jan", "09-Jan", [HUBS[0], ("IG9", "New Hub", "3.3", "10")])
    rows = [("a", "S1", "gas_spot_html", dt.date(2019, 1, 7), dt.datetime(2019, 1, 7, 17), "p1", bytearray(base.encode())),
            ("b", "S1", "gas_spot_html", dt.date(2019, 1, 8), dt.datetime(2019, 1, 8, 17), "p2", bytearray(later.encode()))]
    docs = spark.createDataFrame(rows, DOCS)
    reports = spot_gas.gas_reports(docs)
    got = {(r.file_date.day, r.hub, r.change)
           for r in spot_gas.hub_changes(reports, spot_gas.hub_rows(spot_gas.table_rows(reports))).collect()}
    assert got == {(8, "New Hub", "added"), (8, "Oxbow", "removed")}


# --- power spot reports ------------------------------------------------------------

def _power_html(title, regions, periods, products):
    cells = "".join(
        "<tr>" + "".join(f'<td class="ROW_{k}">{v}</td>' for k, v in enumerate(
            [f"ID{p}", p, idx, "+1.00", "1-2", "3", "4", "5"], start=1)) + "</tr>" for p, idx in products)
    return (f'<html><table><tr><td class="TITLE_1">{title}</td></tr><tr>'
            + "".join(f'<td class="COLUMNHEAD_2">{r}</td>' for r in regions) + '</tr><tr class="UNDERLINE">'
            + "".join(f"<td>{p}</td>" for p in periods)
            + '</tr><tr class="COLUMNHEAD"><td>ID</td><td>Product</td><td>Index</td><td>Change</td><td>Range</td>'
              '<td>Deals</td><td>Volume</td><td>Avg $/Mo</td></tr>' + cells + "</table></html>")


def test_power_blocks_periods_and_year(spark):
    products = [("a", "10.5"), ("b", "N.A."), ("a", "9"), ("b", "8"), ("c", "7"), ("d", "6"), ("c", "5"), ("d", "4")]
    html = _power_html("Day-Ahead Index, delivery Jan 2 ($/MWh)", ["Southeast*", "West"], ["On-peak", "Off-peak*"],
                       products)
    docs = spark.createDataFrame([("p", "S1", "power_spot_html", dt.date(2018, 12, 31),
                                   dt.datetime(2018, 12, 31, 17), "S1/power/x.html", bytearray(html.encode()))], DOCS)
    rows = spot_power.megawatt_daily(docs).collect()
    got = sorted((r.region, r.period, r.hub, None if r["index"] is None else float(r["index"])) for r in rows)
    assert got == sorted([("Southeast", "On-Peak", "a", 10.5), ("Southeast", "On-Peak", "b", None),
                          ("Southeast", "Off-Peak", "a", 9.0), ("Southeast", "Off-Peak", "b", 8.0),
                          ("West", "On-Peak", "c", 7.0), ("West", "On-Peak", "d", 6.0),
                          ("West", "Off-Peak", "c", 5.0), ("West", "Off-Peak", "d", 4.0)])
    assert {r.delivery_date for r in rows} == {dt.date(2019, 1, 2)}


def test_power_latest_capture_of_a_day_wins(spark):
    first = _power_html("delivery Jan 9 ($/MWh)", ["West"], ["On-peak", "Off-peak"], [("a", "1")])
    second = _power_html("delivery Jan 9 ($/MWh)", ["West"], ["On-peak", "Off-peak"], [("a", "2")])
    docs = spark.createDataFrame([
        ("p1", "S1", "power_spot_html", dt.date(2019, 1, 8), dt.datetime(2019, 1, 8, 17), "x1", bytearray(first.encode())),
        ("p2", "S1", "power_spot_html", dt.date(2019, 1, 8), dt.datetime(2019, 1, 9, 9), "x1", bytearray(second.encode())),
    ], DOCS)
    rows = spot_power.megawatt_daily(docs).collect()
    assert [float(r["index"]) for r in rows] == [2.0]
