"""Extraction, KPI and ranking rules on small hand-written pages.

All pages, names and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callsight.operators import extract, scorecard
from callsight.schemas import DASHBOARD_PAGES

DAY = dt.date(2026, 9, 1)
INS_HEAD = ["creName", "Calls", "Contacts", "Fresh Appt", "Cancel", "Re-Appt"]


def table(rows, headers=INS_HEAD, table_id="insScoreLive", extra=""):
    head = "".join(f"<th><div> {h} </div></th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f'<table id="{table_id}" class="grid"{extra}><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'


def page(body, figure='<span id="insLiveAvail">1,245</span>'):
    return f"<html><body>{figure}{body}</body></html>"


def pages_df(spark, items):
    rows = [(i, 7, board, DAY, dt.datetime(2026, 9, 1, 18, 0, i), html) for i, (board, html) in enumerate(items)]
    return spark.createDataFrame(rows, DASHBOARD_PAGES)


def tables_of(spark, items):
    return extract.page_tables(pages_df(spark, items))


def test_decoys_are_ignored_and_text_is_cleaned(spark):
    decoys = ('<script>var t = "<table id=\\"insScoreLive\\"><tr><td>9</td></tr></table>";</script>'
              '<!-- <table id="insScoreLive"><tbody><tr><td>stale</td></tr></tbody></table> -->'
              '<table id="other"><tbody><tr><td>decoy</td></tr></tbody></table>')
    rows = [["<b>A &amp; B</b>", " 1\n2 ", "&lt;3&gt;", "", "x&nbsp;y", "&amp;lt;"]]
    t = tables_of(spark, [("insurance", page(decoys + table(rows)))]).first()
    assert t.has_table and not t.nested and t.reason is None
    assert t.headers == INS_HEAD
    assert t.rows == [["A & B", "1 2", "<3>", "", "x y", "&lt;"]]
    assert t.data_avail == "1,245"


def test_rejection_reasons(spark):
    full = [["a", "1", "1", "1", "1", "1"]]
    items = [
        ("insurance", page("<p>Loading</p>")),
        ("insurance", page(table([["a", "1", "1", "1<table><tr><td>n</td></tr></table>", "1", "1"]]))),
        ("insurance", page(table([["No data available"]]))),
        ("insurance", page(table(full + [["b", "2"]]))),
        ("insurance", page(table([]))),
        ("insurance", page(table(full + [full[0] + ["extra"]]))),
        ("service", page(table(full))),
    ]
    got = {r.page_id: r.reason for r in tables_of(spark, items).collect()}
    assert got == {0: "no_table", 1: "nested_table", 2: "width_mismatch", 3: None, 4: None,
                   5: "width_mismatch", 6: "no_table"}


def test_header_without_div_and_figure_forms(spark):
    html = ('<table id="insScoreLive"><thead><tr><th>plain</th><th><div>Calls<i></i></div></th></tr></thead>'
            '<tbody></tbody></table>')
    items = [("insurance", page(html, '<span id="insLiveAvail"> 317 </span>')),
             ("insurance", page(html, "")),
             ("insurance", page(html, '<span id="insLiveAvail"></span>'))]
    t = tables_of(spark, items).orderBy("page_id")
    rows = t.select("headers", "data_avail").collect()
    assert rows[0].headers == [None, "Calls"]
    assert [r.data_avail for r in rows] == ["317", None, ""]
    values = [r[0] for r in extract.page_data_avail(t).orderBy("page_id").select("data_avail_value").collect()]
    assert values == [317, None, None]


def test_short_rows_are_padded_with_null(spark):
    t = tables_of(spark, [("insurance", page(table([["a", "1", "2", "3", "4", "5"], ["b", "7"]])))])
    rows = extract.html_scorecard(t).orderBy("row_pos").collect()
    assert rows[1].agent == "b" and rows[1].calls == "7" and rows[1].contacts is None


def kpi(spark, rows, headers=INS_HEAD):
    return scorecard.kpi_rows(tables_of(spark, [("insurance", page(table(rows, headers)))])).first()


def test_kpi_row(spark):
    k = kpi(spark, [["a", "1", "1", "3", "0", "1"], ["b", "7", "0", "1", "2", "0"], ["", "15", "9", "0", "0", "0"]])
    assert (k.agents, k.calls, k.calls_per_agent, k.contacts, k.contacts_pct) == (3, 23, 8, 10, 43)
    assert (k.fresh_bookings, k.cancelled, k.rescheduled, k.data_avail, k.kpi_valid) == (4, 2, 1, "1,245", True)


@pytest.mark.parametrize("rows,headers", [
    ([["a", "1", "1,234", "1", "1", "1"]], INS_HEAD),
    ([["a", "0", "0", "1", "1", "1"]], INS_HEAD),
    ([], INS_HEAD),
    ([["a", "1", "1", "1", "1"]], INS_HEAD[:5]),
    ([["a", "1", "1", "", "1", "1"]], INS_HEAD),
])
def test_kpi_row_is_blank_when_any_part_fails(spark, rows, headers):
    k = kpi(spark, rows, headers)
    assert k.kpi_valid is False
    assert all(k[c] is None for c in ["agents", "data_avail", "calls", "calls_per_agent", "contacts",
                                      "contacts_pct", "fresh_bookings", "cancelled", "rescheduled"])


def test_contacts_percent_rounds_the_double_half_to_even(spark):
    k = kpi(spark, [["a", "40", "23", "0", "0", "0"]])
    assert k.contacts_pct == 57
    k = kpi(spark, [["a", "8", "1", "0", "0", "0"]])
    assert k.contacts_pct == 12


def ranked(spark, rows, board="insurance"):
    return scorecard.ranked_pages(tables_of(spark, [(board, page(table(rows)))]), board)


def test_ties_go_to_page_order_both_ways(spark):
    r = ranked(spark, [[f"agent{i}", "5", "1", "3", "0", "0"] for i in range(12)]).first()
    assert [x.row_pos for x in r.top] == list(range(10))
    assert [x.row_pos for x in r.bottom] == list(range(10))


def test_top_and_bottom(spark):
    rows = [[f"a{i}", str(10 + i), "1", str(v), "0", "0"] for i, v in enumerate([3, 9, 1, 9, 0, 5, 2, 8, 7, 4, 6, 1])]
    r = ranked(spark, rows).first()
    assert [x.row_pos for x in r.top] == [1, 3, 7, 8, 10, 5, 9, 0, 6, 2]
    assert [x.row_pos for x in r.bottom] == [4, 2, 11, 6, 0, 9, 5, 10, 8, 7]
    out = scorecard.ranking_rows(ranked(spark, rows), "top", "fresh_appt").orderBy("position").first()
    assert (out.position, out.row_pos, out.agent, out.fresh_appt, out.calls) == (1, 1, "a1", 9, 11)


def test_bad_metric_cell_blocks_rankings(spark):
    r = ranked(spark, [["a", "1", "1", "45%", "0", "0"], ["b", "1", "1", "2", "0", "0"]]).first()
    assert r.rankable is False and r.reject_reason == "bad_cell" and r.top == []


@pytest.mark.parametrize("tr", [
    "<td>a<td>b</td>",
    "<td>a</td><td>b",
    "<td> x <i> </i> y </td><TD class='c'>&amp;lt;</TD>",
    "<td>\n</td><td>&nbsp;</td><td></td>",
    "<td>a&lt;td&gt;b</td>",
    "text<td>1</td>between<td>2</td>after",
])
def test_row_cleaning_equals_cell_by_cell(spark, tr):
    from callsight.functions import html as H
    df = spark.createDataFrame([(tr,)], "tr string")
    by_row = df.select(H.row_cells(F.col("tr"))).first()[0]
    cells = F.regexp_extract_all(F.col("tr"), F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), 1)
    by_cell = df.select(F.transform(cells, H.element_text)).first()[0]
    assert by_row == by_cell
