"""Listings, summaries and audits over one small hand-made service, with the rows each must return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendguard.functions.alerts import APPROACHING, EXCEEDED, UNDER_CONTROL
from spendguard.operators import alerts, currency, reports, spend, validation, views
from spendguard.schemas import RATE_DOCUMENTS
from tests.rows import D, T, budgets_df, expenses_df

JUNE = (D(2024, 6, 1), D(2024, 6, 30))


@pytest.fixture(scope="module")
def budgets(spark):
    return budgets_df(
        spark,
        [
            (1, "ann", "Food", 100, *JUNE, EXCEEDED, 1, " EMAIL "),
            (2, "ann", "Rent", 500, *JUNE, EXCEEDED, 1, "sms"),
            (3, "bob", "Food", 50, D(2024, 7, 1), D(2024, 7, 31)),
            (4, "bob", "food", 10, None, D(2024, 6, 8)),
            (5, "ann", "Food", 20, D(2024, 7, 1), None),
        ],
    )


@pytest.fixture(scope="module")
def expenses(spark):
    rows = [
        ("A", "ann", 60, "Food", T(2024, 6, 2, 9)),
        ("B", "ann", 45, "Food", T(2024, 6, 30)),
        ("C", "ann", 7, "Food", T(2024, 6, 30, 0, 0, 1)),  # after the last midnight of the period
        ("D", "ann", 460, "Rent", T(2024, 6, 1)),
        ("E", "bob", -5, "Food", T(2024, 7, 4)),
        ("F", "bob", 3, "Fun", T(2024, 7, 4)),
    ]
    return expenses_df(spark, rows + rows[:1])  # A was delivered twice


def plain(df, *columns):
    """Rows as a sorted list of tuples, with money as floats."""
    as_plain = lambda v: float(v) if type(v).__name__ == "Decimal" else v
    return sorted((tuple(map(as_plain, r)) for r in df.select(*columns or df.columns).collect()), key=str)


def test_listings(spark, budgets):
    assert views.list_budgets(budgets).columns == ["budget_id", "user_id", "category", "amount", "start_date", "end_date"]
    assert plain(views.list_budgets(budgets), "budget_id") == [(i,) for i in range(1, 6)]
    assert plain(views.budgets_for_user(budgets, "bob"), "budget_id") == [(3,), (4,)]
    assert plain(views.budgets_for_user(budgets, "Bob"), "budget_id") == []
    ids = spark.createDataFrame([(2,), (2,), (9,), (None,)], "budget_id long")
    assert plain(views.budget_by_id(budgets, ids), "budget_id", "comments") == [(2, EXCEEDED)]
    assert plain(views.user_categories(budgets)) == [("ann", "Food"), ("ann", "Rent"), ("bob", "Food"), ("bob", "food")]
    soon = views.budgets_ending_soon(budgets, D(2024, 6, 23), days=7)
    assert plain(soon, "budget_id", "days_left") == [(1, 7), (2, 7), (4, -15)]
    assert plain(reports.audit_null_dates(budgets), "budget_id", "end_date") == [(4, D(2024, 6, 8)), (5, None)]


def test_expenses_of_a_period(expenses):
    assert plain(spend.expenses_in_period(expenses, "ann", "Food", *JUNE), "ids") == [("A",), ("B",)]
    assert plain(spend.total_expenses(expenses, "ann", "Food", *JUNE)) == [(105.0,)]
    assert plain(spend.total_expenses(expenses, "ann", "food", *JUNE)) == [(None,)]


def test_alert_tables(budgets, expenses):
    outbox = alerts.alert_outbox(budgets, expenses)
    assert plain(outbox, "budget_id", "channel", "message") == [
        (1, "email", EXCEEDED), (2, "console", APPROACHING), (3, "console", UNDER_CONTROL),
        (4, "console", UNDER_CONTROL), (5, "console", UNDER_CONTROL),
    ]
    changes = alerts.alert_status_changes(budgets, expenses)
    assert plain(changes, "budget_id", "previous", "message", "spent") == [
        (2, EXCEEDED, APPROACHING, 460.0), (3, None, UNDER_CONTROL, -5.0), (4, None, UNDER_CONTROL, 0.0), (5, None, UNDER_CONTROL, 0.0),
    ]
    refreshed = alerts.apply_alert_comments(budgets, expenses)
    assert refreshed.columns == budgets.columns
    assert plain(refreshed, "budget_id", "comments", "alert_preference")[:2] == [(1, EXCEEDED, " EMAIL "), (2, APPROACHING, "sms")]
    assert plain(alerts.user_alert_summary(budgets, expenses)) == [("ann", 3, 1, 1, 1, 620.0, 565.0), ("bob", 2, 0, 0, 2, 60.0, -5.0)]


def test_spend_reports(budgets, expenses):
    june, july = D(2024, 6, 1), D(2024, 7, 1)
    assert plain(spend.monthly_spend_by_category(expenses)) == [
        (june, "Food", 112.0, 3, 1), (june, "Rent", 460.0, 1, 1), (july, "Food", -5.0, 1, 1), (july, "Fun", 3.0, 1, 1),
    ]
    assert plain(reports.spending_trend(budgets, expenses), "budget_id", "spent") == [(1, 112.0), (2, 460.0), (3, -5.0), (4, 0.0), (5, 112.0)]
    assert plain(spend.duplicate_expense_report(expenses)) == [("A", 2, "ann", 60.0, T(2024, 6, 2, 9))]
    unbudgeted = spend.unbudgeted_spend(expenses, budgets)
    assert plain(unbudgeted, "user_id", "category_name", "spent", "expense_count") == [("bob", "Fun", 3.0, 1)]


def test_codes_used_under_several_names(expenses):
    coded = expenses.withColumn("category_id", F.when(F.col("category_name") == "Rent", "R").otherwise("F"))
    assert plain(spend.category_code_conflicts(coded)) == [("F", "Food", 2, 4, 107.0), ("F", "Fun", 2, 1, 3.0)]


def test_audit_lists_each_broken_rule_once_per_key(spark, budgets, expenses):
    long = budgets_df(spark, [(6, "u" * 1001, "é" * 100, 1, *JUNE, "c" * 501), (6, None, "x" * 101, 1, *JUNE)])
    broken = validation.audit_constraints(budgets.unionByName(long), expenses)
    assert plain(broken) == sorted(
        [
            ("budgets", "4", "start_date", "NOT_NULL", 1), ("budgets", "5", "end_date", "NOT_NULL", 1),
            ("budgets", "6", "budget_id", "PRIMARY_KEY", 2), ("budgets", "6", "user_id", "LENGTH", 1),
            ("budgets", "6", "user_id", "NOT_NULL", 1), ("budgets", "6", "comments", "LENGTH", 1),
            ("budgets", "6", "category", "LENGTH", 1), ("expenses", "A", "ids", "PRIMARY_KEY", 2),
        ],
        key=str,
    )


def test_a_later_rate_document_replaces_the_days_earlier_one(spark):
    day = D(2024, 6, 1)
    documents = [
        (1, "inr", day, T(2024, 6, 1, 1), '{"date": "2024-06-01", "inr": {"usd": 0.5, "eur": 0.25}}'),
        (2, "inr", day, T(2024, 6, 1, 5), '{"date": "2024-06-01", "inr": {"usd": 0.75, "gbp": null, "aud": "0.1"}}'),
        (2, "inr", day, T(2024, 6, 1, 5), '{"date": "2024-06-01", "inr": {"usd": 0.75, "gbp": null, "aud": "0.1"}}'),
        (3, "usd", day, T(2024, 6, 1, 1), '{"date": "2024-06-01", "usd": {"inr": 2}}'),
        (4, "chf", day, T(2024, 6, 1, 1), "not a document"),
    ]
    rates = currency.exchange_rates_from_documents(spark.createDataFrame(documents, RATE_DOCUMENTS))
    assert plain(rates) == [("inr", "usd", day, 0.75, 2), ("usd", "inr", day, 2.0, 3)]
