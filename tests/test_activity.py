"""Agent activity on a small literal table with the awkward cases spelled out.

The call rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callsight.operators import activity, calls as call_ops
from callsight.schemas import BRAND_MODEL, CALL_HISTORY

DAY = dt.date(2024, 1, 15)
TS = dt.datetime(2024, 1, 15, 23, 0)

# call_id, agent, call_date, call_time, model, initiation, disposition, disposition_id, assignment_id
ROWS = [
    (1, "a", DAY, "09:05:00", "m1", "initiated", "Contacts", 1, 100),
    (2, "a", DAY, "13:05:59", "m2", "initiated", "Contacts", 6, 100),
    (3, "a", DAY, "n/a", "zz", "failed", "NonContacts", None, 101),
    (4, "b", DAY, "9:00:00", "m1", "initiated", "Contacts", 2, None),
    (None, "b", DAY, "10:00:00", "m1", "initiated", "NonContacts", 3, 102),
    (None, "c", DAY, "00:10:00", "zz", None, None, 43, 103),
    (7, None, DAY, "bad", "m2", "initiated", "contacts", 11, 104),
    (8, "a", dt.date(2024, 1, 14), "08:00:00", "m1", "initiated", "Contacts", 1, 105),
]


def calls_df(spark, rows=ROWS):
    full = [(r[0], 10, r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], TS) for r in rows]
    return spark.createDataFrame(full, CALL_HISTORY)


def brands_df(spark, extra=()):
    return spark.createDataFrame([("m1", "Alpha"), ("m2", "Beta"), *extra], BRAND_MODEL)


def run(spark, brands=None):
    calls = call_ops.calls_for_date(calls_df(spark), DAY)
    out = activity.agent_activity(calls, brands or brands_df(spark))
    return [tuple(r) for r in out.orderBy("position").drop("dealer_id", "call_date").collect()]


def test_activity_table_in_report_order(spark):
    # Agent b sorts after a although b called first: the order uses the smallest raw text.
    assert run(spark) == [
        (1, "Beta", None, None, None, 1, 1, 0, 0, "100%"),
        (2, None, "c", "12:10 AM", "12:10 AM", 1, 0, 0, 0, None),
        (3, "Alpha", "a", "09:05 AM", "01:05 PM", 3, 2, 1, 2, "33%"),
        (4, "Alpha", "b", "09:00 AM", "10:00 AM", 2, 2, 0, 1, "200%"),
    ]


def test_model_listed_twice_counts_twice(spark):
    rows = run(spark, brands_df(spark, [("m1", "Gamma")]))
    by_agent = {r[2]: r for r in rows}
    assert by_agent["a"][5:] == (4, 3, 1, 3, "50%")
    assert by_agent["b"][5:] == (4, 4, 0, 2, "200%")


def test_case_insensitive_counts_lower_case_label(spark):
    out = activity.agent_activity_case_insensitive(call_ops.calls_for_date(calls_df(spark), DAY),
                                                   brands_df(spark))
    row = out.where(F.col("agent_key").isNull()).first()
    assert row.contacts == 1 and row.unique_contacts == 1


def test_by_brand_sums_to_agent_totals(spark):
    calls = calls_df(spark)
    by_brand = activity.agent_activity_by_brand(calls, brands_df(spark, [("m1", "Gamma")]))
    totals = activity.agent_activity(calls, brands_df(spark, [("m1", "Gamma")]))
    a = {(r.call_date, r.agent): r.t for r in by_brand.groupBy("call_date", "agent")
         .agg(F.sum("total_calls").alias("t")).collect()}
    b = {(r.call_date, r.agent): r.total_calls for r in totals.collect()}
    assert a == b


def test_result_ignores_input_partitioning(spark, tmp_dir):
    from reference_rows import scale_dir
    from callsight.sources.tables import read_brands, read_calls
    base = scale_dir("sf0.001")
    calls, brands = read_calls(spark, base), read_brands(spark, base)
    one = activity.agent_activity(calls.coalesce(1), brands).collect()
    many = activity.agent_activity(calls.repartition(7), brands).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_many_days_equal_single_day_runs(spark):
    from reference_rows import scale_dir
    from callsight.sources.tables import read_brands, read_calls
    base = scale_dir("sf0.001")
    calls, brands = read_calls(spark, base), read_brands(spark, base)
    days = sorted(r[0] for r in calls.select("call_date").distinct().collect())[:3]
    every = activity.agent_activity(calls, brands)
    for day in days:
        single = activity.agent_activity(call_ops.calls_for_date(calls, day), brands)
        assert sorted(map(tuple, single.collect()), key=str) == sorted(
            map(tuple, every.where(F.col("call_date") == day).collect()), key=str)
