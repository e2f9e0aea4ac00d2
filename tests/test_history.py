"""Alert history, category spellings, statements in a second currency, and the night job."""

from __future__ import annotations

import os

import pytest

from spendguard.functions.alerts import EXCEEDED, UNDER_CONTROL
from spendguard.operators import alerts
from spendguard.operators.spelling import category_spelling_impact
from spendguard.operators.statements import MONTHLY_STATEMENTS_IN_CURRENCY_SQL, monthly_statements_in_currency
from spendguard.plans.spend_jobs import monthly_statements_in_currency_job
from spendguard.plans.write_jobs import nightly_budget_run_job
from spendguard.schemas import RATE_DOCUMENTS
from spendguard.sources import tables
from tests.conftest import data_dir
from tests.rows import D, T, budgets_df, expenses_df
from tests.sql_check import duck

JUNE = (D(2024, 6, 1), D(2024, 6, 30))


def test_other_spellings_of_a_category(spark):
    budgets = budgets_df(spark, [(1, "u", "Caf\u00c9", 100, *JUNE), (2, "u", "Rent", 10, *JUNE)])
    expenses = expenses_df(
        spark,
        [("A", "u", 50, "Caf\u00c9", T(2024, 6, 2)), ("B", "u", 45, " caf\u00e9", T(2024, 6, 2)), ("C", "u", 5, "CAF\u00c9 ", T(2024, 6, 30)),
         ("D", "u", 7, "caf\u00e9", T(2024, 6, 30, 1)), ("E", "u", 7, "cafe", T(2024, 6, 3)), ("F", "u", 9, "Rent", T(2024, 6, 3))],
    )
    (row,) = category_spelling_impact(budgets, expenses).collect()
    assert (row.budget_id, row.category, row.spellings) == (1, "Caf\u00c9", [" caf\u00e9", "CAF\u00c9 "])
    assert (float(row.spent), float(row.missed), row.message, row.message_if_fixed) == (50.0, 50.0, UNDER_CONTROL, EXCEEDED)


def test_expenses_convert_at_the_rate_of_their_day(spark):
    body = lambda rate: f'{{"inr": {{"usd": {rate}}}}}'
    documents = spark.createDataFrame(
        [(1, "inr", D(2024, 1, 10), T(2024, 1, 10), body(0.5)), (2, "inr", D(2024, 1, 10), T(2024, 1, 11), body(0.25)),
         (3, "inr", D(2024, 1, 10), T(2024, 1, 12), body("null")), (4, "inr", D(2024, 1, 20), T(2024, 1, 20), body(2))],
        RATE_DOCUMENTS,
    )
    expenses = expenses_df(
        spark,
        [("A", "u", 100, "x", T(2024, 1, 9, 23)), ("B", "u", 8, "x", T(2024, 1, 19, 23)), ("C", "u", 1, "y", T(2024, 1, 20)),
         ("D", "u", 3, "y", T(2024, 3, 1)), ("E", "v", 3, "y", T(2023, 12, 31))],
    )
    got = {(r.user_id, r.spend_month): (float(r.spent), r.converted, r.unconverted) for r in monthly_statements_in_currency(expenses, documents).collect()}
    assert got == {("u", D(2024, 1, 1)): (109.0, 4.0, 1), ("u", D(2024, 3, 1)): (3.0, 6.0, 0), ("v", D(2023, 12, 1)): (3.0, None, 1)}


def test_statements_match_reference_sql(spark):
    folder = data_dir("odd")
    keyed = lambda rows: {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    got = keyed(monthly_statements_in_currency_job(spark, folder).collect())
    expected = keyed(duck(folder).execute(MONTHLY_STATEMENTS_IN_CURRENCY_SQL).fetchall())
    assert got.keys() == expected.keys()
    for key, (spent, target, converted, unconverted) in got.items():
        assert (spent, target, unconverted) == (expected[key][0], expected[key][1], expected[key][3])
        # Sums of doubles differ in their last digits with the order of adding.
        assert converted == pytest.approx(expected[key][2], rel=1e-12, abs=1e-9)


def test_night_job_chains_its_steps(spark, scratch_dir):
    folder, target = data_dir("sf0.001"), os.path.join(scratch_dir, "nightly")
    final = {r.budget_id: r for r in nightly_budget_run_job(spark, folder, target).collect()}
    imported = {r.budget_id for r in spark.read.parquet(f"{target}/imported").collect()}
    changed = spark.read.parquet(f"{target}/changed")
    assert imported & set(final) and len(imported) > tables.budgets(spark, folder).count()
    now = {r.budget_id: r.message for r in alerts.budget_alerts(changed, tables.expenses(spark, folder)).collect()}
    assert {k: r.comments for k, r in final.items()} == now
    assert spark.read.parquet(f"{target}/request_outcomes").count() == tables.budget_requests(spark, folder).count()
