"""Estimates within their bounds, fair samples, useful models, and HTML that reads back."""

from __future__ import annotations

import datetime as dt
import math
from html.parser import HTMLParser
from pyspark.sql import functions as F

from callsight.operators import approx
from callsight.operators.calls import current_calls
from callsight.schemas import CALL_HISTORY

DAY = dt.date(2026, 10, 1)


def test_unique_contact_estimates(spark):
    for size in (10, 40, 100, 200, 1000):
        calls = spark.range(300 * size).select(
            F.lit(1).alias("dealer_id"), F.lit(DAY).alias("call_date"), F.lit("Contacts").alias("disposition"),
            (F.col("id") % 300).cast("string").alias("agent"), F.col("id").alias("assignment_id"))
        found = [r.est_unique_contacts for r in approx.approx_unique_contacts(calls).collect()]
        assert len(found) == 300
        assert sum(abs(n - size) <= max(1, 0.05 * size) for n in found) >= 0.95 * 300, size


def test_audit_sample_is_uniform_and_repeatable(spark):
    # 4,000 agents with ten calls each, and one with two.
    calls = spark.range(40_002).select(
        F.col("id").alias("call_id"), F.lit(1).alias("dealer_id"), F.lit(DAY).alias("call_date"),
        F.floor(F.col("id") / 10).cast("string").alias("agent"), F.lit(None).cast("string").alias("call_time"),
        F.lit("Contacts").alias("disposition"), F.lit(1).alias("disposition_id"), F.lit(1).alias("assignment_id"))
    ids = [r.call_id for r in approx.call_audit_sample(calls).collect()]
    assert len(ids) == len(set(ids)) == 4_000 * 3 + 2
    by_place = [sum(i % 10 == place for i in ids) for place in range(10)]
    assert all(1_050 < n < 1_350 for n in by_place)
    assert sorted(ids) == sorted(r.call_id for r in approx.call_audit_sample(calls.repartition(5)).collect())


def day_calls(agent, day, n, contacts, hour=9):
    """Made-up calls of an agent's day."""
    return [(1, DAY + dt.timedelta(day), agent, 1 if i < contacts else 6, i, "initiated",
             None if hour is None else f"{hour + i % 8}:00:00") for i in range(n)]


CALLS = "dealer_id long, call_date date, agent string, disposition_id int, call_id long, initiation string, call_time string"


class Cells(HTMLParser):
    """Texts of the cells of a page, row by row."""

    def __init__(self, html):
        super().__init__()
        self.rows, self.open = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        if tag in ("td", "th"):
            self.rows[-1].append("")
            self.open = True

    def handle_endtag(self, tag):
        self.open = self.open and tag not in ("td", "th")

    def handle_data(self, data):
        if self.open:
            self.rows[-1][-1] += data
