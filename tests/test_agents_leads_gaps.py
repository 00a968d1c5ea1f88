"""Work stretches, month appraisals, lead cohorts and delivery gaps on small made-up rows."""

from __future__ import annotations

import datetime as dt

from callsight import schemas
from callsight.operators import agents, leads, scorecard
from callsight.operators.calls import attempt_order
from callsight.plans import calls as call_jobs

DAY = dt.date(2026, 9, 7)
HISTORY = "dealer_id long, board string, report_date date, agent string, fresh long"


def calls(spark, rows):
    """Current calls from (dealer, agent, date, time, disposition, lead)."""
    return spark.createDataFrame(
        [(i, d, agent, date, time, None, None, said, None, lead, dt.datetime(2026, 9, 9))
         for i, (d, agent, date, time, said, lead) in enumerate(rows)], schemas.CALL_HISTORY)


def test_only_longer_pauses_split_a_day(spark):
    times = ["9:00:00", "09:00:00", "10:00:00", "11:00:01", "n/a", None, "11:00:01", "23:59:59"]
    rows = [(1, agent, DAY, t, None, None) for t, agent in zip(times, ["Asha", " asha"] * 4, strict=True)]
    rows += [(1, "Asha", DAY + dt.timedelta(1), "00:00:00", None, None), (1, None, DAY, "9:00:00", None, None)]
    found = agents.agent_work_stretches(calls(spark, rows)).orderBy("call_date", "stretch").collect()
    assert [tuple(r)[3:] for r in found] == [
        (1, "09:00:00", "10:00:00", 3, None), (2, "11:00:01", "11:00:01", 2, 3601), (3, "23:59:59", "23:59:59", 1, 46798),
        (1, "00:00:00", "00:00:00", 1, None)]
    assert {r.name_key for r in found} == {"asha"}


def test_a_huge_cell_affects_only_its_own_row(spark):
    current = calls(spark, [
        (1, "Asha", DAY, None, "Contacts", 7), (1, "ASHA ", DAY, None, "Contacts", 7), (1, "asha", DAY, None, "Contacts", None),
        (1, "Ravi", DAY, None, "NonContacts", 8), (1, "Total", DAY, None, "Contacts", 9), (1, "  ", DAY, None, "Contacts", 9)])
    history = spark.createDataFrame([
        (1, "insurance", DAY, "Asha", 2**62), (1, "insurance", DAY, "asha", 2**62), (1, "service", DAY, "Asha", None),
        (1, "insurance", DAY, "Ravi", 3), (1, "service", DAY, "Meera", 4), (1, "insurance", DAY, "total", 9)], HISTORY)
    rows = {r.name_key: tuple(r)[3:] for r in agents.agent_month_appraisal(current, history).collect()}
    assert rows == {"asha": (1, 3, 3, 1, None, None, None), "ravi": (1, 1, 0, 0, 3, None, None), "meera": (0, 0, 0, 0, None, 4, None)}


def test_cohort_shares_grow(spark):
    day = lambda n: DAY + dt.timedelta(n)
    rows = [(1, None, day(0), None, None, 1), (1, None, day(3), None, "Contacts", 1), (1, None, day(9), None, "Contacts", 1),
            (1, None, day(6), None, None, 2), (1, None, day(2), None, None, 3), (1, None, day(5), None, "Contacts", 3),
            (1, None, day(7), None, "Contacts", 4), (1, None, day(7), None, "Contacts", None)]
    found = sorted(tuple(r) for r in leads.lead_contact_cohorts(calls(spark, rows)).collect())
    assert found == [(1, day(0), 0, 3, 0, 0, 0.0), (1, day(0), 3, 3, 2, 2, 2 / 3), (1, day(7), 0, 1, 1, 1, 1.0)]


def test_a_lead_over_many_parts_is_numbered_through(spark):
    # One lead with most calls, so that the sorted parts cut it several times.
    rows = [(1, None, DAY + dt.timedelta(i % 7), f"{i % 23}:0:0" if i % 5 else None, None, 7 if i % 3 else i) for i in range(3000)]
    current = calls(spark, rows + [(1, None, DAY, None, None, None)])
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = attempt_order(current, "call_id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    expected, leads_calls = {}, {}
    for i, (_, _, date, time, _, lead) in enumerate(rows):
        leads_calls.setdefault(lead, []).append((date, int(time.split(":")[0]) if time else 99, i))
    for ordered in map(sorted, leads_calls.values()):
        expected |= {c[2]: (n + 1, ordered[n - 1][2] if n else None) for n, c in enumerate(ordered)}
    assert {r.call_id: (r.attempt, r.before and r.before.call_id) for r in found} == expected
    assert len(found) == len(rows)


def test_rerun_call_lists_replace_only_their_date(spark, tmp_path):
    codes = spark.createDataFrame([(4, "Busy", "NonContacts")], schemas.DISPOSITION_CODES)
    written = lambda name: spark.read.parquet(str(tmp_path / "lists" / name)).count()

    def run(rows, day):
        folder = str(tmp_path / f"in-{len(list(tmp_path.iterdir()))}")
        calls(spark, rows).write.parquet(f"{folder}/call_history.parquet")
        codes.write.parquet(f"{folder}/disposition_codes.parquet")
        return call_jobs.next_day_call_lists(spark, folder, day, str(tmp_path / "lists")).collect()

    # Records arrive on 9 September, so they are known to the lists of that day.
    day = dt.date(2026, 9, 9)
    first = [(1, "Asha", DAY, "9:0:0", None, 1), (1, "Ravi", DAY, None, None, 1), (2, "Meera", DAY, None, "contacts", 5)]
    assert sorted((r.dealer_id, r.assignment_id, r.agent, r.attempts) for r in run(first, day)) == [(1, 1, "Ravi", 2), (2, 5, "Meera", 1)]
    assert run(first, DAY) == [] and len(run(first, day + dt.timedelta(1))) == 2
    assert len(run([*first, (2, "Meera", DAY, None, "Contacts", 5)], "2026-09-09")) == 1
    assert written("run_date=2026-09-09") == 1 and written("run_date=2026-09-10") == 2


def test_sums_beyond_a_bigint_leave_other_dealers_alone(spark):
    history = spark.createDataFrame([(d, "insurance", DAY, a, n, n) for d, a, n in [
        (1, "Asha", 2**62), (1, "Asha", 2**62), (1, "Ravi", 5), (2, "Meera", 3)]], HISTORY + ", calls long")
    ranking = scorecard.agent_period_fresh_ranking(history).collect()
    assert sorted(tuple(r)[:4] for r in ranking) == [(1, 1, "Asha", None), (1, 2, "Ravi", 5), (2, 1, "Meera", 3)]
    compared = scorecard.activity_scorecard_reconciliation(calls(spark, [(2, "meera", DAY, None, None, None)]), history).collect()
    assert sorted(tuple(r)[2:] for r in compared) == [("asha", None, None, None), ("meera", 1, 3, -2), ("ravi", None, 5, None)]
