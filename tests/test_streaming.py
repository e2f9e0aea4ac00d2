"""The streaming jobs equal their batch counterparts across restarts, copies and late records."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from spendguard.functions.alerts import APPROACHING, EXCEEDED, UNDER_CONTROL
from spendguard.operators.alerts import budget_alerts
from spendguard.schemas import BUDGET_REQUESTS
from spendguard.streaming import alerts, budget_changes, logs, requests
from spendguard.streaming import expenses as streams
from tests.rows import D, T, budgets_df, expenses_df

RUN_TO_END = {"availableNow": True}


def _paths(scratch_dir, *names):
    base = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex}")
    return [os.path.join(base, n) for n in names]


def _deliver(spark, rows, source):
    expenses_df(spark, rows).coalesce(1).write.mode("append").parquet(source)


def _run(query_or_queries):
    for q in query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]:
        q.awaitTermination()


def test_ingest_keeps_each_record_once_across_a_restart(spark, scratch_dir):
    source, table, quarantine, ckpt = _paths(scratch_dir, "feed", "table", "quarantine", "ckpt")
    first = [("A", "u", 10, "Food", T(2024, 1, 1)), ("B", "u", -5, "Food", T(2024, 1, 2))]
    # The second delivery repeats A and brings a record with no user (made up to be quarantined).
    second = [("A", "u", 10, "Food", T(2024, 1, 1)), ("C", "v", 7, "Rent", T(2023, 6, 1)), ("D", None, 1, "Food", T(2024, 1, 3))]
    for rows in (first, second):
        _deliver(spark, rows, source)
        _run(streams.start_expense_ingest(streams.read_expense_stream(spark, source, 1), table, quarantine, ckpt, RUN_TO_END))
    stored = sorted(r.ids for r in spark.read.parquet(table).collect())
    assert stored == ["A", "B", "C"]
    assert [r.ids for r in spark.read.parquet(quarantine).collect()] == ["D"]


@pytest.mark.parametrize("compact_every", [100, 1])
def test_spend_stream_equals_batch_totals(spark, scratch_dir, compact_every):
    source, out, ckpt = _paths(scratch_dir, "feed", "out", "ckpt")
    deliveries = [
        [("A", "u", 10, "Food", T(2024, 1, 1)), ("B", "u", 5, "Food", T(2024, 1, 2))],
        [("A", "u", 10, "Food", T(2024, 1, 1)), ("C", "u", -3, "Food", T(2022, 1, 1)), ("D", "v", 1, "food", T(2024, 1, 1))],
    ]
    for rows in deliveries:
        _deliver(spark, rows, source)
        _run(streams.start_spend_stream(streams.read_expense_stream(spark, source, 1), out, ckpt, RUN_TO_END, compact_every))
    got = {(r.user_id, r.category_name): float(r.spent) for r in streams.current_spend(spark, out).collect()}
    assert got == {("u", "Food"): 12.0, ("v", "food"): 1.0}


@pytest.mark.parametrize("compact_every", [100, 1])
def test_alert_stream_counts_late_records_and_sees_budget_edits(spark, scratch_dir, compact_every):
    source, out, ckpt, changes = _paths(scratch_dir, "feed", "out", "ckpt", "changes")
    versions = []

    def edit(*rows):
        versions.append(budgets_df(spark, rows))
        before = versions[-2] if len(versions) > 1 else None
        budget_changes.publish_changes(budget_changes.changed_budgets(versions[-1], before), changes, len(versions))

    def run(rows):
        _deliver(spark, rows, source)
        stream = streams.read_expense_stream(spark, source, 1)
        edits = budget_changes.read_change_stream(spark, changes)
        _run(alerts.start_alert_stream(stream, edits, out, ckpt, RUN_TO_END, compact_every))
        return {r.budget_id: (float(r.spent), r.message) for r in alerts.current_alerts(spark, out).collect()}

    edit((1, "u", "Food", 100, D(2024, 1, 1), D(2024, 1, 31)))
    assert run([("A", "u", 50, "Food", T(2024, 1, 5))]) == {1: (50.0, UNDER_CONTROL)}
    # A record recorded months late still counts; a copy of A does not count twice.
    late = [("B", "u", 40, "Food", T(2024, 1, 31), T(2024, 6, 1)), ("A", "u", 50, "Food", T(2024, 1, 5))]
    assert run(late) == {1: (90.0, APPROACHING)}
    edit((1, "u", "Food", 80, D(2024, 1, 1), D(2024, 1, 31)))
    assert run([("C", "u", 0, "Food", T(2024, 2, 1))]) == {1: (90.0, EXCEEDED)}
    # Budget 2 appears and budget 1 is withdrawn.
    edit((2, "u", "Food", 500, D(2024, 1, 1), D(2024, 1, 31)))
    assert run([("E", "w", 1, "Rent", T(2024, 1, 1))]) == {2: (90.0, UNDER_CONTROL)}
    # Budget 2 passes to a user whose expense arrived before.
    edit((2, "w", "Rent", 1, D(2024, 1, 1), D(2024, 1, 31)))
    assert run([("F", "u", 1, "Food", T(2024, 1, 2))]) == {2: (1.0, EXCEEDED)}
    for log in ("daily", "alerts"):
        assert os.path.isdir(os.path.join(out, log, logs.COMPACTED)) == (compact_every == 1)


def test_a_micro_batch_writes_only_the_alerts_it_changed(spark, scratch_dir):
    source, out, ckpt, changes = _paths(scratch_dir, "feed", "out", "ckpt", "changes")
    budgets = budgets_df(spark, [(i, f"u{i}", "Food", 100, D(2024, 1, 1), D(2024, 1, 31)) for i in range(20)])
    budget_changes.publish_changes(budget_changes.changed_budgets(budgets), changes, 0)
    for ids, user in (("A", "u3"), ("B", "u7")):
        _deliver(spark, [(ids, user, 95, "Food", T(2024, 1, 5))], source)
        edits = budget_changes.read_change_stream(spark, changes)
        _run(alerts.start_alert_stream(streams.read_expense_stream(spark, source, 1), edits, out, ckpt, RUN_TO_END))
    assert [r.budget_id for r in spark.read.parquet(f"{out}/alerts/batch_id=1").collect()] == [7]
    messages = {r.budget_id: r.message for r in alerts.current_alerts(spark, out).collect()}
    assert messages == {i: APPROACHING if i in (3, 7) else UNDER_CONTROL for i in range(20)}


def test_new_spend_is_added_without_reading_old_spend(spark, scratch_dir):
    source, out, ckpt, changes, aside = _paths(scratch_dir, "feed", "out", "ckpt", "changes", "aside")
    budgets = budgets_df(spark, [(i, f"u{i}", "Food", 100, D(2024, 1, 1), D(2024, 1, 31)) for i in (1, 2)])
    budget_changes.publish_changes(budget_changes.changed_budgets(budgets), changes, 0)
    # The last record lies outside the period of u2's budget.
    for rows in ([("A", "u1", 50, "Food", T(2024, 1, 5))], [("B", "u1", 40, "Food", T(2024, 1, 6)), ("C", "u2", 9, "Food", T(2024, 3, 1))]):
        _deliver(spark, rows, source)
        edits = budget_changes.read_change_stream(spark, changes)
        _run(alerts.start_alert_stream(streams.read_expense_stream(spark, source, 1), edits, out, ckpt, RUN_TO_END))
        if not os.path.exists(aside):
            os.rename(f"{out}/daily/batch_id=0", aside)
    assert {r.budget_id: float(r.spent) for r in alerts.current_alerts(spark, out).collect()} == {1: 90.0, 2: 0.0}
    assert [r.budget_id for r in spark.read.parquet(f"{out}/alerts/batch_id=1").collect()] == [1]


def test_alert_stream_equals_batch_alerts_on_odd_rows(spark, scratch_dir):
    source, out, ckpt, changes = _paths(scratch_dir, "feed", "out", "ckpt", "changes")
    january = (D(2024, 1, 1), D(2024, 1, 31))
    budgets = budgets_df(
        spark,
        [
            (1, "u", "Food", 100, *january),
            (2, "u", "Food", None, *january),
            (3, "u", None, 100, *january),
            (4, None, "Food", 100, *january),
            (5, "u", "Food", 100, None, D(2024, 1, 31)),
            (6, "u", "Food", 100, D(2024, 1, 31), D(2024, 1, 1)),
            (7, "v", "Food", 0, *january),
        ],
    )
    budget_changes.publish_changes(budget_changes.changed_budgets(budgets), changes, 0)
    # Made up to hold copies, refunds that even out, missing values and an expense late on the last day.
    deliveries = [
        [("A", "u", 60, "Food", T(2024, 1, 5)), ("A", "u", 60, "Food", T(2024, 1, 5)), ("B", "v", 5, "Food", T(2024, 1, 5))],
        [("C", "u", 7, "Food", T(2024, 1, 31, 12)), ("D", "u", 30, "Food", T(2024, 1, 31)), ("E", None, 1, "Food", T(2024, 1, 5))],
        [],
        [("B", "v", 5, "Food", T(2024, 1, 5)), ("F", "v", -5, "Food", T(2024, 1, 6)), ("G", "u", None, "Food", T(2024, 1, 7)), ("H", "u", 1, None, T(2024, 1, 8))],
        [("I", "u", 4, "Food", T(2024, 1, 9)), ("J", "u", -4, "Food", T(2024, 1, 10))],
    ]
    for rows in deliveries:
        _deliver(spark, rows, source)
        edits = budget_changes.read_change_stream(spark, changes)
        _run(alerts.start_alert_stream(streams.read_expense_stream(spark, source, 1), edits, out, ckpt, RUN_TO_END))
    at_once = budget_alerts(budgets, expenses_df(spark, [r for rows in deliveries for r in rows]))
    assert sorted(alerts.current_alerts(spark, out).collect()) == sorted(at_once.collect())


def test_large_micro_batches_are_written_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(alerts, "FEWEST_FILES", 1)
    monkeypatch.setattr(alerts, "ROWS_PER_FILE", 10)
    source, out, ckpt, changes = _paths(scratch_dir, "feed", "out", "ckpt", "changes")
    budgets = budgets_df(spark, [(i, f"u{i}", "Food", 100, D(2024, 1, 1), D(2024, 1, 31)) for i in range(20)])
    budget_changes.publish_changes(budget_changes.changed_budgets(budgets), changes, 0)
    _deliver(spark, [(f"E{i}", f"u{i}", 95, "Food", T(2024, 1, 5)) for i in range(20)], source)
    edits = budget_changes.read_change_stream(spark, changes)
    _run(alerts.start_alert_stream(streams.read_expense_stream(spark, source), edits, out, ckpt, RUN_TO_END))
    for log in ("daily", "alerts"):
        written = [n for n in os.listdir(os.path.join(out, log, "batch_id=0")) if n.endswith(".parquet")]
        assert 1 < len(written) <= 4
    assert {r.message for r in alerts.current_alerts(spark, out).collect()} == {APPROACHING}


def test_requests_and_expenses_meet_in_the_live_tables(spark, scratch_dir):
    asks, source, table, changes, out, c1, c2 = _paths(scratch_dir, "asks", "feed", "table", "changes", "out", "c1", "c2")
    requests.open_budget_table(budgets_df(spark, [(1, "ann", "Food", 100, D(2024, 1, 1), D(2024, 1, 31))]), table, changes)
    log = [
        [(1, "create", "2", "bob", "Rent", "10", "1-1-2024", "31-1-2024"), (2, "edit", "1", "eve", "Food", "5", "1-1-2024", "2-1-2024")],
        [(3, "patch", "1", "ann", "Rent", "", "", ""), (4, "delete_id", "2", *[None] * 5), (5, "create", "2", "bob", "Food", "9", "1-1-2024", "9-1-2024")],
    ]
    spend = [[("A", "ann", 95, "Rent", T(2024, 1, 5)), ("B", "bob", 9, "Food", T(2024, 1, 5))], [("A", "ann", 95, "Rent", T(2024, 1, 5))]]
    for rows, records in zip(log, spend):
        full = [(r[0], T(2024, 5, r[0]), *r[1:], None, None, None) for r in rows]
        spark.createDataFrame(full, BUDGET_REQUESTS).coalesce(1).write.mode("append").parquet(asks)
        _deliver(spark, records, source)
        _run(requests.start_request_stream(requests.read_request_stream(spark, asks), table, changes, c1, RUN_TO_END))
        edits = budget_changes.read_change_stream(spark, changes)
        _run(alerts.start_alert_stream(streams.read_expense_stream(spark, source), edits, out, c2, RUN_TO_END))
    assert {r.request_id: r.error_code for r in requests.request_outcomes(spark, table).collect()} == {
        1: None, 2: "USER_NOT_FOUND", 3: None, 4: None, 5: None
    }
    found = {r.budget_id: (r.user_id, r.category, float(r.spent), r.message) for r in alerts.current_alerts(spark, out).collect()}
    assert found == {1: ("ann", "Rent", 95.0, APPROACHING), 2: ("bob", "Food", 9.0, EXCEEDED)}
    assert {r.budget_id: r.category for r in requests.current_budgets(spark, table).collect()} == {1: "Rent", 2: "Food"}


def test_a_batch_of_requests_finds_the_current_budgets_once(spark, scratch_dir, monkeypatch):
    asks, table, changes, ckpt = _paths(scratch_dir, "asks", "table", "changes", "ckpt")
    january = (D(2024, 1, 1), D(2024, 1, 31))
    requests.open_budget_table(budgets_df(spark, [(i, f"u{i}", "Food", 100, *january) for i in range(5)]), table, changes)
    log = [(1, T(2024, 5, 1), "delete_user", None, "u1", *[None] * 7), (2, T(2024, 5, 2), "edit", "2", "u2", "Rent", "5", "1-1-2024", "9-1-2024", *[None] * 3)]
    spark.createDataFrame(log, BUDGET_REQUESTS).coalesce(1).write.parquet(asks)
    found, current = spark.sparkContext.accumulator(0), requests._current

    def count(budget_id):
        found.add(1)
        return budget_id

    counted = F.udf(count, "bigint").asNondeterministic()
    monkeypatch.setattr(requests, "_current", lambda rows: current(rows).withColumn("budget_id", counted("budget_id")))
    _run(requests.start_request_stream(requests.read_request_stream(spark, asks), table, changes, ckpt, RUN_TO_END))
    assert found.value == 5
    monkeypatch.undo()
    assert {r.budget_id: r.category for r in requests.current_budgets(spark, table).collect()} == {0: "Food", 2: "Rent", 3: "Food", 4: "Food"}


def test_readers_pass_over_a_batch_still_being_written(spark, scratch_dir):
    source, out, ckpt = _paths(scratch_dir, "feed", "out", "ckpt")
    _deliver(spark, [("A", "u", 10, "Food", T(2024, 1, 1))], source)
    _run(streams.start_spend_stream(streams.read_expense_stream(spark, source, 1), out, ckpt, RUN_TO_END))
    os.makedirs(os.path.join(out, "batch_id=1", "_temporary"))
    assert [float(r.spent) for r in streams.current_spend(spark, out).collect()] == [10.0]
