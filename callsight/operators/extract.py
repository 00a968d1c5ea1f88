"""From saved dashboard pages to scorecard rows.

``page_tables`` reads every page once into a compact row: headers, body rows,
the data-available figure and a rejection reason. Everything downstream works
on that row, never on the HTML again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.functions import html as H

# Element ids per dashboard board: (scorecard table, "data available" figure).
BOARD_IDS = {
    "insurance": ("insScoreLive", "insLiveAvail"),
    "service": ("svcScoreLive", "svcLiveAvail"),
}

PAGE_KEYS = ["page_id", "dealer_id", "board", "report_date"]


def _per_board(build, board: Column, boards: dict) -> Column:
    """CASE over the boards, so each page runs only its own board's patterns."""
    expr = None
    for name, ids in boards.items():
        branch = build(*ids)
        expr = F.when(board == name, branch) if expr is None else expr.when(board == name, branch)
    return expr


def page_tables(pages: DataFrame, boards: dict = BOARD_IDS) -> DataFrame:
    """One row per page: target found, nested, headers, body rows, figure and reason."""
    board = F.col("board")
    clean = pages.select(*PAGE_KEYS, "captured_at", H.without_noise(F.col("html")).alias("_clean"))
    found = clean.select(
        *PAGE_KEYS, "captured_at",
        F.coalesce(_per_board(lambda t, f: H.has_table(F.col("_clean"), t), board, boards),
                   F.lit(False)).alias("has_table"),
        _per_board(lambda t, f: H.table_inner(F.col("_clean"), t), board, boards).alias("_inner"),
        _per_board(lambda t, f: H.figure_text(F.col("_clean"), f), board, boards).alias("data_avail"),
    )
    parsed = found.select(
        *PAGE_KEYS, "captured_at", "has_table", "data_avail",
        (F.col("has_table") & H.is_nested(F.col("_inner"))).alias("nested"),
        F.when(F.col("has_table"), H.header_names(F.col("_inner"))).alias("headers"),
        F.when(F.col("has_table"), H.body_rows(F.col("_inner"))).alias("rows"),
    )
    widest = F.array_max(F.transform(F.col("rows"), F.size))
    reason = (F.when(~F.col("has_table"), F.lit("no_table"))
              .when(F.col("nested"), F.lit("nested_table"))
              .when((F.size("rows") > 0) & (widest != F.size("headers")), F.lit("width_mismatch")))
    row = parsed.withColumn("reason", reason)
    # The page row is emitted through a generator: Spark does not push filters on
    # generated fields below it, so a later filter on has_table or reason never
    # re-runs the patterns in the scan (and on one core before the spread).
    return row.select(F.inline(F.array(F.struct(*row.columns))))


def current_pages(tables: DataFrame) -> DataFrame:
    """Only the latest capture per dealer, board and day (ties to the larger page_id)."""
    w = (Window.partitionBy("dealer_id", "board", "report_date")
         .orderBy(F.col("captured_at").desc(), F.col("page_id").desc()))
    return tables.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def latest_captures(pages: DataFrame) -> DataFrame:
    """The latest saved page per dealer, board and day, chosen by its keys alone.

    Pages are then parsed once each, and superseded ones not at all.
    """
    keys = ["dealer_id", "board", "report_date"]
    latest = pages.groupBy(*keys).agg(F.max(F.struct("captured_at", "page_id")).alias("_latest"))
    return pages.join(latest.select("_latest.page_id"), "page_id", "left_semi")


def html_table_headers(tables: DataFrame) -> DataFrame:
    return tables.where("has_table").select(*PAGE_KEYS, "headers")


def html_table_cells(tables: DataFrame) -> DataFrame:
    """Every body cell with its row and column position, for readable targets."""
    rows = (tables.where(F.col("has_table") & ~F.col("nested"))
            .select(*PAGE_KEYS, F.posexplode("rows").alias("row_pos", "_cells")))
    return rows.select(*PAGE_KEYS, "row_pos", F.posexplode("_cells").alias("col_pos", "cell"))


def page_data_avail(tables: DataFrame) -> DataFrame:
    return tables.select(*PAGE_KEYS, "data_avail", H.figure_value(F.col("data_avail")).alias(
        "data_avail_value"))


def rejected_pages(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("reason").isNotNull()).select(*PAGE_KEYS, "reason")


def cell_under(name: str | Column, headers: str = "headers", cells: str = "cells") -> Column:
    """The cell under the first header equal to ``name``; NULL when absent or the row is short."""
    label = F.lit(name) if isinstance(name, str) else name
    return F.get(F.col(cells), F.array_position(F.col(headers), label).cast("int") - 1)


def fresh_header(board: Column) -> Column:
    """Name of the fresh-bookings column on each board."""
    return F.when(board == "insurance", F.lit("Fresh Appt")).otherwise(F.lit("FreshBookings"))


def html_scorecard(tables: DataFrame) -> DataFrame:
    """One text row per scorecard body row of the accepted pages, cells bound to names."""
    rows = (tables.where(F.col("reason").isNull())
            .select(*PAGE_KEYS, "headers", F.posexplode("rows").alias("row_pos", "cells")))
    return rows.select(
        *PAGE_KEYS, F.col("row_pos").cast("int").alias("row_pos"),
        cell_under("creName").alias("agent"),
        cell_under("Calls").alias("calls"),
        cell_under("Contacts").alias("contacts"),
        cell_under(fresh_header(F.col("board"))).alias("fresh"),
        cell_under("Cancel").alias("cancelled"),
        cell_under("Re-Appt").alias("rescheduled"),
        "cells",
    )
