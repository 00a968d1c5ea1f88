"""Scorecard analytics: typed measures, the KPI row, rankings and history.

A page's scorecard is small (one row per agent), so per-page results — the KPI
row, the top and bottom lists — are computed with higher-order array functions
on the page row itself. That keeps them narrow: no shuffle per page, and a
dealer holding many pages only adds more independent rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions.numbers import round_half_even, strict_integer
from callsight.functions.text import name_key
from callsight.operators.extract import PAGE_KEYS, current_pages, fresh_header

# Integer measures per board, in display order.
MEASURES = {
    "insurance": ["Calls", "Contacts", "Fresh Appt", "Cancel", "Re-Appt"],
    "service": ["Calls", "Connected", "FreshBookings"],
}

# Ranking metric per board and the columns that must be clean for a ranking.
RANK_METRIC = {"insurance": "Fresh Appt", "service": "FreshBookings"}
RANK_REQUIRED = {"insurance": ["Fresh Appt"], "service": ["FreshBookings", "Calls"]}
TOP_K = 10


def _rows() -> Column:
    return F.coalesce(F.col("rows"), F.array().cast("array<array<string>>"))


def _index(name: str | Column) -> Column:
    label = F.lit(name) if isinstance(name, str) else name
    return F.array_position(F.col("headers"), label).cast("int")


def _values(name: str | Column) -> Column:
    """The column's cells as clean integers (NULL where a cell fails or is missing)."""
    idx = _index(name)
    return F.transform(_rows(), lambda r: strict_integer(F.get(r, idx - 1)))


def _present(name: str | Column) -> Column:
    return F.coalesce(_index(name) > 0, F.lit(False))


def _clean(name: str | Column) -> Column:
    """The column exists and every body cell under it passes the integer rule."""
    return _present(name) & ~F.exists(_values(name), lambda v: v.isNull())


def _total(name: str | Column) -> Column:
    """Sum of the clean values; NULL when it passes the range of a bigint."""
    return F.aggregate(_values(name), F.lit(0).cast("bigint"),
                       lambda acc, v: F.try_add(acc, F.coalesce(v, F.lit(0).cast("bigint"))))


def _sum_or_null(name: str | Column) -> Column:
    """Sum of the clean values; NULL when no cell under the column is clean."""
    vals = F.filter(_values(name), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: F.try_add(a, v)))


def scorecard_rows(tables: DataFrame) -> DataFrame:
    """Body rows of accepted pages with their position, cells and the page headers."""
    return (tables.where(F.col("reason").isNull())
            .select(*PAGE_KEYS, "headers",
                    F.posexplode("rows").alias("row_pos", "cells"))
            .withColumn("row_pos", F.col("row_pos").cast("int")))


def _board_measures(board: Column) -> Column:
    expr = None
    for name, cols in MEASURES.items():
        arr = F.array(*[F.lit(c) for c in cols])
        expr = F.when(board == name, arr) if expr is None else expr.when(board == name, arr)
    return expr


def _typed(rows: DataFrame, extra: list[Column]) -> DataFrame:
    exploded = rows.select(*PAGE_KEYS, "row_pos", "headers", "cells", *extra,
                           F.explode(_board_measures(F.col("board"))).alias("measure"))
    idx = F.array_position(F.col("headers"), F.col("measure")).cast("int")
    text = F.get(F.col("cells"), idx - 1)
    value = strict_integer(text)
    names = [c for c in exploded.columns if c not in ("headers", "cells", "measure")]
    return exploded.where(idx > 0).select(*names, "measure", text.alias("text"),
                                          value.alias("value"), value.isNull().alias("bad"))


def scorecard_measures_typed(rows: DataFrame) -> DataFrame:
    """Each measure cell as an integer with a bad flag, for measures the page has."""
    return _typed(rows, [])


def scorecard_bad_cells(rows: DataFrame) -> DataFrame:
    """Quarantine list of measure cells that are not clean integers, with the row's agent."""
    agent = F.get(F.col("cells"), F.array_position(F.col("headers"), F.lit("creName")).cast("int") - 1)
    return (_typed(rows, [agent.alias("agent")]).where("bad")
            .select(*PAGE_KEYS, "row_pos", "measure", "agent", "text"))


def kpi_rows(tables: DataFrame) -> DataFrame:
    """The nine-field KPI row of each insurance page, blank unless every part is sound.

    The row is invalid (all nine NULL, ``kpi_valid`` false) when the page is
    rejected, a needed column is absent, any of its cells fails the integer
    rule, there are no agents or no calls.
    """
    cre = _index("creName")
    agents = F.when(cre > 0, F.size(F.filter(_rows(),
                                             lambda r: F.get(r, cre - 1).isNotNull()))
                    ).otherwise(F.lit(0)).cast("bigint")
    cols = MEASURES["insurance"]
    calls, contacts, fresh, cancel, reappt = [_total(c) for c in cols]
    valid = F.col("reason").isNull()
    for c, total in zip(cols, (calls, contacts, fresh, cancel, reappt), strict=True):
        valid = valid & _clean(c) & total.isNotNull()
    valid = F.coalesce(valid & (agents > 0) & (calls > 0), F.lit(False))

    def keep(x: Column) -> Column:
        return F.when(F.col("kpi_valid"), x)

    staged = tables.select("dealer_id", "report_date", "page_id", "data_avail",
                           agents.alias("_agents"), calls.alias("_calls"), contacts.alias("_contacts"),
                           fresh.alias("_fresh"), cancel.alias("_cancel"), reappt.alias("_reappt"),
                           valid.alias("kpi_valid"))
    return staged.select(
        "dealer_id", "report_date", "page_id",
        keep(F.col("_agents")).alias("agents"),
        keep(F.col("data_avail")).alias("data_avail"),
        keep(F.col("_calls")).alias("calls"),
        keep(round_half_even(F.col("_calls") / F.col("_agents"))).alias("calls_per_agent"),
        keep(F.col("_contacts")).alias("contacts"),
        keep(round_half_even((F.col("_contacts") / F.col("_calls")) * 100)).alias("contacts_pct"),
        keep(F.col("_fresh")).alias("fresh_bookings"),
        keep(F.col("_cancel")).alias("cancelled"),
        keep(F.col("_reappt")).alias("rescheduled"),
        "kpi_valid",
    )


def scorecard_kpis(tables: DataFrame) -> DataFrame:
    """KPI row per dealer and day from the latest insurance capture."""
    return kpi_rows(current_pages(tables.where(F.col("board") == "insurance")))


def _rank_problem(board: str) -> Column:
    """Why a page cannot be ranked: its rejection, a missing or an unclean column; else NULL."""
    missing, unclean = F.lit(False), F.lit(False)
    for c in RANK_REQUIRED[board]:
        missing = missing | ~_present(c)
        unclean = unclean | ~_clean(c)
    return (F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(missing, F.lit("missing_column"))
            .when(unclean, F.lit("bad_cell")))


def _highest_first(items: Column, k: int) -> Column:
    """The ``k`` items of the largest metric; ties keep the page's order.

    The bitwise complement turns the order of integers round without overflow.
    """
    keyed = F.transform(items, lambda x: F.struct(
        F.bitwise_not(x["metric"]).alias("order"), x["row_pos"].alias("row_pos"), x.alias("item")))
    return F.transform(F.slice(F.sort_array(keyed), 1, k), lambda x: x["item"])


def ranked_pages(tables: DataFrame, board: str, k: int = TOP_K, latest: bool = True) -> DataFrame:
    """Latest capture per dealer and day of one board, with its top and bottom ``k`` rows.

    Pages that cannot be ranked keep ``rankable`` false and empty lists. Pass
    ``latest=False`` when ``tables`` already holds only the latest captures.
    """
    pages = tables.where(F.col("board") == board)
    pages = current_pages(pages) if latest else pages
    metric_idx, calls_idx, cre_idx = _index(RANK_METRIC[board]), _index("Calls"), _index("creName")
    items = F.transform(_rows(), lambda r, i: F.struct(
        strict_integer(F.get(r, metric_idx - 1)).alias("metric"),
        i.cast("int").alias("row_pos"),
        F.get(r, cre_idx - 1).alias("agent"),
        strict_integer(F.get(r, calls_idx - 1)).alias("calls"),
        r.alias("cells")))
    problem = _rank_problem(board)
    staged = pages.select("dealer_id", "board", "report_date", "page_id", "headers", "rows",
                          problem.alias("reject_reason"), problem.isNull().alias("rankable"),
                          items.alias("_items"), F.size(_rows()).alias("n_rows"))
    empty = F.slice(F.col("_items"), 1, 0)
    return staged.select(
        "dealer_id", "board", "report_date", "page_id", "headers", "rows", "reject_reason",
        "rankable", "n_rows",
        F.when(F.col("rankable"), _highest_first(F.col("_items"), k))
        .otherwise(empty).alias("top"),
        F.when(F.col("rankable"), F.slice(F.sort_array("_items"), 1, k))
        .otherwise(empty).alias("bottom"),
    )


def ranking_rows(ranked: DataFrame, which: str, metric_name: str) -> DataFrame:
    """The ``top`` or ``bottom`` list as rows with position 1..k."""
    rows = ranked.where("rankable").select("dealer_id", "report_date", "page_id",
                                           F.posexplode(which).alias("_p", "_r"))
    return rows.select("dealer_id", "report_date", "page_id",
                       (F.col("_p") + 1).cast("int").alias("position"),
                       F.col("_r.row_pos").alias("row_pos"), F.col("_r.agent").alias("agent"),
                       F.col("_r.metric").alias(metric_name), F.col("_r.calls").alias("calls"))


def top_bottom_overlap(ranked: DataFrame) -> DataFrame:
    """Rows present in both lists of each key that has ranking rows."""
    return ranked.where(F.col("rankable") & (F.col("n_rows") > 0)).select(
        "dealer_id", "board", "report_date", F.col("n_rows").cast("bigint").alias("rows"),
        F.size(F.array_intersect(F.col("top.row_pos"), F.col("bottom.row_pos"))).cast("bigint")
        .alias("overlap"))


def scorecard_history(tables: DataFrame) -> DataFrame:
    """Every scorecard row of the latest accepted capture of each key, typed."""
    rows = scorecard_rows(current_pages(tables))

    def num(name: str | Column) -> Column:
        return strict_integer(F.get(F.col("cells"), F.array_position(F.col("headers"), (
            F.lit(name) if isinstance(name, str) else name)).cast("int") - 1))

    return rows.select(
        "dealer_id", "board", "report_date", "page_id", "row_pos",
        F.get(F.col("cells"), F.array_position(F.col("headers"), F.lit("creName")).cast("int") - 1)
        .alias("agent"),
        num("Calls").alias("calls"), num("Contacts").alias("contacts"),
        num(fresh_header(F.col("board"))).alias("fresh"),
        num("Cancel").alias("cancelled"), num("Re-Appt").alias("rescheduled"))


def scorecard_header_drift(tables: DataFrame) -> DataFrame:
    """Distinct column layouts per dealer and board, with how often and when each appeared."""
    return (tables.where("has_table").groupBy("dealer_id", "board", "headers")
            .agg(F.count(F.lit(1)).alias("pages"), F.min("report_date").alias("first_date"),
                 F.max("report_date").alias("last_date")))


def page_calls_sum(tables: DataFrame) -> DataFrame:
    """Per page: the sum of its clean Calls cells; NULL when rejected or none is clean."""
    return tables.withColumn("calls_sum", F.when(F.col("reason").isNull(), _sum_or_null("Calls")))


def data_avail_vs_calls(tables: DataFrame) -> DataFrame:
    """Dashboard figure against the scorecard's own call total, per latest accepted page."""
    from callsight.functions.html import figure_value
    pages = page_calls_sum(current_pages(tables)).where(F.col("reason").isNull())
    value = figure_value(F.col("data_avail"))
    return pages.select("dealer_id", "board", "report_date", "page_id",
                        value.alias("data_avail_value"), "calls_sum",
                        F.try_subtract(value, F.col("calls_sum")).alias("gap"))


def page_refresh_changes(tables: DataFrame) -> DataFrame:
    """First against last capture of each scorecard captured more than once."""
    sums = page_calls_sum(tables).select("dealer_id", "board", "report_date", "page_id",
                                         "captured_at", "calls_sum")
    capture = F.struct("captured_at", "page_id", "calls_sum")
    agg = (sums.groupBy("dealer_id", "board", "report_date")
           .agg(F.count(F.lit(1)).alias("captures"), F.min(capture).alias("_first"),
                F.max(capture).alias("_last"))
           .where(F.col("captures") >= 2))
    return agg.select("dealer_id", "board", "report_date", "captures",
                      F.col("_first.page_id").alias("first_page_id"),
                      F.col("_last.page_id").alias("last_page_id"),
                      F.col("_first.calls_sum").alias("first_calls"),
                      F.col("_last.calls_sum").alias("last_calls"))


def kpi_day_over_day(kpis: DataFrame) -> DataFrame:
    """Valid KPI days next to the change since the dealer's previous valid day."""
    valid = kpis.where("kpi_valid")
    w = Window.partitionBy("dealer_id").orderBy("report_date")

    def change(c: str) -> Column:
        return F.try_subtract(F.col(c), F.lag(c).over(w))

    return valid.select(
        "dealer_id", "report_date", F.lag("report_date").over(w).alias("prev_date"),
        "calls", change("calls").alias("calls_change"),
        "fresh_bookings", change("fresh_bookings").alias("fresh_change"),
        "contacts_pct", change("contacts_pct").alias("contacts_pct_change"))


def agent_period_fresh_ranking(history: DataFrame, from_date: dt.date | str | None = None,
                               to_date: dt.date | str | None = None, k: int = TOP_K) -> DataFrame:
    """Per dealer, the ``k`` agents with the most fresh insurance bookings in a date range.

    A total beyond the range of a bigint is ranked by its true size and given as NULL.
    """
    rows = history.where((F.col("board") == "insurance") & F.col("agent").isNotNull())
    if from_date is not None:
        rows = rows.where(F.col("report_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        rows = rows.where(F.col("report_date") <= F.lit(to_date).cast("date"))
    totals = rows.groupBy("dealer_id", "agent").agg(
        F.coalesce(F.sum(F.col("fresh").cast("decimal(38,0)")), F.lit(0)).alias("_sum"),
        F.count_distinct("report_date").alias("days"))
    w = Window.partitionBy("dealer_id").orderBy(F.col("_sum").desc(), F.col("agent").asc())
    return (totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("dealer_id", "position", "agent", F.col("_sum").try_cast("bigint").alias("fresh_total"), "days"))


def top_agent_streaks(top_rows: DataFrame) -> DataFrame:
    """Per dealer and agent, the longest run of consecutive days in the top list."""
    days = (top_rows.where(F.col("agent").isNotNull())
            .select("dealer_id", "agent", "report_date").distinct())
    w = Window.partitionBy("dealer_id", "agent").orderBy("report_date")
    runs = days.withColumn("_run", F.date_sub(F.col("report_date"), F.row_number().over(w) - 1))
    lengths = runs.groupBy("dealer_id", "agent", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min("report_date").alias("_start"))
    best = lengths.groupBy("dealer_id", "agent").agg(
        F.sum("_len").alias("top_days"),
        F.max(F.struct(F.col("_len"), F.date_diff(F.lit("9999-12-31").cast("date"), F.col("_start"))
                       .alias("_neg_start"), F.col("_start"))).alias("_best"))
    return best.select("dealer_id", "agent", F.col("top_days").cast("bigint").alias("top_days"),
                       F.col("_best._len").cast("int").alias("longest_streak"),
                       F.col("_best._start").alias("streak_start"))


def activity_scorecard_reconciliation(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Calls in the call records against calls on the insurance scorecard, per agent-day.

    Both sides are counted per exact name first, so the name normalisation runs
    once per distinct spelling.
    """
    hist = (calls.where(F.col("agent").isNotNull())
            .groupBy("dealer_id", F.col("call_date").alias("report_date"), "agent")
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("name_key", name_key(F.col("agent")))
            .groupBy("dealer_id", "report_date", "name_key")
            .agg(F.sum("_n").alias("history_calls")))
    card = (history.where((F.col("board") == "insurance") & F.col("agent").isNotNull())
            .groupBy("dealer_id", "report_date", "agent").agg(F.sum(F.col("calls").cast("decimal(38,0)")).alias("_c"))
            .withColumn("name_key", name_key(F.col("agent")))
            .groupBy("dealer_id", "report_date", "name_key")
            .agg(F.sum("_c").try_cast("bigint").alias("scorecard_calls")))
    joined = hist.join(card, ["dealer_id", "report_date", "name_key"], "full_outer")
    return joined.select("dealer_id", "report_date", "name_key",
                         F.col("history_calls").cast("bigint").alias("history_calls"),
                         "scorecard_calls", F.try_subtract("history_calls", "scorecard_calls").alias("diff"))


def scorecard_total_check(tables: DataFrame) -> DataFrame:
    """Per latest accepted page with a Total row: each measure's column sum against that row.

    The Total row is the first body row whose agent cell reads ``Total`` (any
    case). ``rows_sum`` adds the clean cells of the other rows, ``bad_cells``
    counts those that fail the integer rule, and ``diff`` is the Total row's
    value minus ``rows_sum``.
    """
    pages = current_pages(tables).where(F.col("reason").isNull())
    cre = _index("creName")
    is_total = F.transform(_rows(), lambda r: F.coalesce(F.lower(F.get(r, cre - 1)) == "total", F.lit(False)))
    total_pos = F.array_position(is_total, F.lit(True)).cast("int")
    staged = pages.select("dealer_id", "board", "report_date", "page_id", "headers", "rows",
                          total_pos.alias("_total_pos"),
                          F.explode(_board_measures(F.col("board"))).alias("measure"))
    staged = staged.where((F.col("_total_pos") > 0) & (_index(F.col("measure")) > 0))
    idx = _index(F.col("measure"))
    others = F.filter(_rows(), lambda r, i: i != F.col("_total_pos") - 1)
    vals = F.transform(others, lambda r: strict_integer(F.get(r, idx - 1)))
    clean = F.filter(vals, lambda v: v.isNotNull())
    rows_sum = F.aggregate(clean, F.lit(0).cast("bigint"), lambda a, v: F.try_add(a, v))
    total_value = strict_integer(F.get(F.get(_rows(), F.col("_total_pos") - 1), idx - 1))
    return staged.select("dealer_id", "board", "report_date", "page_id", "measure",
                         rows_sum.alias("rows_sum"), total_value.alias("total_value"),
                         F.try_subtract(total_value, rows_sum).alias("diff"),
                         (F.size(vals) - F.size(clean)).cast("bigint").alias("bad_cells"))
