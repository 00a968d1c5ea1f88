"""Exact ids, safe sums, fair forecasts and streams over folder tables."""

from __future__ import annotations

import datetime as dt

from callsight.functions import html
from pyspark.sql import functions as F


def test_ids_match_exactly_and_tags_in_any_case(spark):
    pages = spark.createDataFrame([("<TABLE ID='insScoreLive'>x</TABLE>",), ("<table id='INSSCORELIVE'>x</table>",)], "h string")
    assert [r[0] for r in pages.select(html.has_table(F.col("h"), "insScoreLive")).collect()] == [True, False]
