"""Reading tables and figures out of saved dashboard pages.

A saved page is one HTML string. Everything here is a Column expression over
that string built from Spark's regular-expression and higher-order array
functions, so extraction runs inside the JVM, row by row, with no shuffle and
no Python worker.

Rules:

* HTML comments and the content of ``script`` and ``style`` elements are ignored,
  so commented-out copies and script strings never count as markup.
* The target table is the first ``table`` whose ``id`` is exactly the wanted id.
* Text of an element: tags removed, the entities ``&lt;`` ``&gt;`` ``&nbsp;`` and
  ``&amp;`` decoded (``&amp;`` last, so ``&amp;lt;`` stays ``&lt;``), white-space
  runs made one space, trimmed.
* A target that contains another ``table`` is flagged as nested; its first
  closing tag would otherwise cut the table short.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsight.functions.text import WHITESPACE_RUN, squeeze_spaces

# Comments (an unclosed one runs to the end), and script or style content.
NOISE = (r"(?is)<!--.*?(?:-->|\z)"
         r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
         r"|<style\b[^>]*>.*?(?:</style\s*>|\z)")
TAG = r"<[^>]*>"


def without_noise(html: Column) -> Column:
    return F.regexp_replace(html, NOISE, "")


def _decoded_text(fragment: Column) -> Column:
    """Tags removed and the four entities decoded (``&amp;`` last)."""
    text = F.regexp_replace(fragment, TAG, "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def element_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment."""
    return squeeze_spaces(_decoded_text(fragment))


# Unicode noncharacters, never part of interchanged text, mark cell edges while
# a whole row is cleaned at once.
CELL_START = "\ufdd0"
CELL_END = "\ufdd1"


def _id_attr(element_id: str) -> str:
    q = re.escape(element_id)
    return rf"""\sid\s*=\s*(?:"(?-i:{q})"|'(?-i:{q})')"""


def table_open(table_id: str) -> str:
    return rf"(?is)<table\b[^>]*?{_id_attr(table_id)}[^>]*>"


def has_table(clean: Column, table_id: str) -> Column:
    return clean.rlike(table_open(table_id))


def table_inner(clean: Column, table_id: str) -> Column:
    """Markup between the target's opening tag and the first closing table tag."""
    return F.regexp_extract(clean, table_open(table_id) + r"(.*?)(?:</table\s*>|\z)", 1)


def is_nested(inner: Column) -> Column:
    return inner.rlike(r"(?i)<table\b")


def _section(inner: Column, tag: str) -> Column:
    return F.regexp_extract(inner, rf"(?is)<{tag}\b[^>]*>(.*?)(?:</{tag}\s*>|\z)", 1)


def header_names(inner: Column) -> Column:
    """For each ``th`` of the head row, the text of its first ``div`` (NULL without one)."""
    head_row = F.regexp_extract(_section(inner, "thead"), r"(?is)<tr\b[^>]*>(.*?)(?:</tr\s*>|\z)", 1)
    cells = F.regexp_extract_all(head_row, F.lit(r"(?is)<th\b[^>]*>(.*?)</th\s*>"), 1)
    return F.transform(cells, lambda th: F.when(
        th.rlike(r"(?i)<div\b"),
        element_text(F.regexp_extract(th, r"(?is)<div\b[^>]*>(.*?)(?:</div\s*>|\z)", 1))))


def row_cells(tr: Column) -> Column:
    """The text of each ``td`` of one row.

    The cell tags become edge marks, then tags, entities and white space are
    handled once for the whole row; each cell is the text between a start and
    the next end mark, trimmed. This gives the same text as cleaning each cell
    on its own, with a few regular expressions per row instead of per cell.
    """
    start, end = CELL_START, CELL_END
    marked = F.regexp_replace(F.regexp_replace(tr, r"(?is)<td\b[^>]*>", start), r"(?is)</td\s*>", end)
    text = F.regexp_replace(_decoded_text(marked), WHITESPACE_RUN, " ")
    cells = F.regexp_extract_all(text, F.lit(f"{start}([^{end}]*){end}"), 1)
    return F.transform(cells, lambda c: F.trim(F.replace(c, F.lit(start), F.lit(""))))


def body_rows(inner: Column) -> Column:
    """The ``tbody`` rows, each as the list of its ``td`` texts, in page order."""
    rows = F.regexp_extract_all(_section(inner, "tbody"), F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)
    return F.transform(rows, row_cells)


def figure_text(clean: Column, element_id: str) -> Column:
    """Text of the first element with the given id; NULL when there is none."""
    pattern = rf"(?is)<([a-z][a-z0-9]*)\b[^>]*?{_id_attr(element_id)}[^>]*>(.*?)</\1\s*>"
    return element_text(F.get(F.regexp_extract_all(clean, F.lit(pattern), 2), 0))


def figure_value(text: Column) -> Column:
    """The figure as a number once thousands commas are removed; NULL unless only digits remain."""
    digits = F.replace(text, F.lit(","), F.lit(""))
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
