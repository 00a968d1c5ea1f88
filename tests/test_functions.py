"""Column rules on small literal inputs: time of day, integer cells, rates, text keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callsight.functions import numbers, text, timeofday as tod

TIMES = [
    ("9:05:00", True, "09:05:00", "09:05 AM"),
    ("09:05:00", True, "09:05:00", "09:05 AM"),
    ("1:2:3", True, "01:02:03", "01:02 AM"),
    ("00:10:00", True, "00:10:00", "12:10 AM"),
    ("13:05:59", True, "13:05:59", "01:05 PM"),
    ("12:00:00", True, "12:00:00", "12:00 PM"),
    ("23:59:59", True, "23:59:59", "11:59 PM"),
    ("24:00:00", False, None, None),
    ("10:60:00", False, None, None),
    ("09:05", False, None, None),
    ("09:05:03.5", False, None, None),
    (" 09:05:00", False, None, None),
    ("09:05:00 ", False, None, None),
    ("09:05:00\n", False, None, None),
    ("009:05:00", False, None, None),
    ("n/a", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
]


def test_time_of_day_rules(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TIMES], "t string")
    secs = tod.seconds_of_day(F.col("t"))
    got = df.select("t", tod.is_parsable(F.col("t")).alias("ok"), tod.format_24h(secs).alias("h24"),
                    tod.format_12h(secs).alias("h12")).collect()
    assert [tuple(r) for r in got] == TIMES


CELLS = [(" 12 ", 12), ("+3", 3), ("-4", -4), ("007", 7), ("", None), ("1.0", None), ("1,234", None),
         ("45%", None), ("-", None), ("NaN", None), (None, None), ("9223372036854775807", 9223372036854775807),
         ("9223372036854775808", None), ("١٢", None)]


def test_integer_rule(spark):
    df = spark.createDataFrame([(c,) for c, _ in CELLS], "c string")
    got = df.select(numbers.strict_integer(F.col("c"))).collect()
    assert [r[0] for r in got] == [v for _, v in CELLS]


@pytest.mark.parametrize("n,d,expected", [(1, 8, "13%"), (3, 8, "38%"), (23, 40, "58%"), (0, 5, "0%"),
                                          (2, 1, "200%"), (1, 3, "33%"), (2, 3, "67%"), (1, 0, None)])
def test_percent_half_up(spark, n, d, expected):
    row = spark.range(1).select(numbers.percent_text(F.lit(n), F.lit(d))).first()
    assert row[0] == expected


@pytest.mark.parametrize("n,d,expected", [(1, 8, 12), (3, 8, 38), (23, 40, 57), (1, 2, 50)])
def test_percent_half_even_double(spark, n, d, expected):
    row = spark.range(1).select(numbers.round_half_even((F.lit(n) / F.lit(d)) * 100)).first()
    assert row[0] == expected


def test_name_key_folds_case_space_and_form(spark):
    # Made-up names: "Dëya" written precomposed and as e + combining diaeresis.
    names = ["Dëya T", "Dëya  T", " dËYA T ", "Deya T", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(text.name_key(F.col("n"))).collect()]
    assert got[0] == got[1] == got[2] == "dëya t"
    assert got[3] == "deya t" and got[4] is None


def test_escape_html(spark):
    row = spark.range(1).select(text.escape_html(F.lit('x&<>"q')), text.escape_html(F.lit(None).cast("string"))).first()
    assert row[0] == 'x&amp;&lt;&gt;"q' and row[1] == ""


ORDER_TEXTS = ["", " ", "\u0000", "0:00:00", "00:00:00", "10:00:00", "9:00:00", "9:00:0", "09:05",
               "09:05:00", "09:05:00.5", "23:59:59", "24:00:00", "n/a", "é", "9:00:00\u0000", "/", ";",
               "10:00:00 ", "1:2:3", "12:34:56789"]


def test_order_key_matches_text_order_against_valid_times(spark):
    df = spark.createDataFrame([(t,) for t in ORDER_TEXTS], "t string")
    got = df.select("t", tod.text_order_key(F.col("t")).alias("k"), tod.is_parsable(F.col("t")).alias("ok")).collect()
    keys = {r.t: (r.k, r.ok) for r in got}
    for p in [t for t in ORDER_TEXTS if keys[t][1]]:
        for u in ORDER_TEXTS:
            if keys[u][0] < keys[p][0]:
                assert u < p, (u, p)
            elif keys[u][0] == keys[p][0]:
                assert u >= p, (u, p)
            else:
                assert u > p, (u, p)


def test_first_text_seconds_equals_parse_of_smallest_text(spark):
    import itertools
    groups = [list(c) for c in itertools.combinations(ORDER_TEXTS, 3)][:300]
    rows = [(i, t) for i, g in enumerate(groups) for t in g] + [(9999, None)]
    df = spark.createDataFrame(rows, "g int, t string")
    packed, other = tod.first_text_marks(F.col("t"))
    agg = df.groupBy("g").agg(F.min(packed).alias("p"), F.min(other).alias("o"), F.min("t").alias("m"))
    got = agg.select("g", tod.first_text_seconds(F.col("p"), F.col("o")).alias("s"),
                     tod.seconds_of_day(F.col("m")).alias("want")).collect()
    assert all(r.s == r.want for r in got)
