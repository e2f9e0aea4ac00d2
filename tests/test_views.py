"""Filters, display formats and the overlap finder."""

from __future__ import annotations

import itertools

import pytest

from spendguard.errors import InvalidParameterError
from spendguard.operators import views
from tests.rows import D, budgets_df

CALENDAR = [
    (1, "u", "Food", 10, D(2024, 3, 1), D(2024, 5, 31)),
    (2, "u", "Food", 10, D(2023, 11, 1), D(2024, 2, 29)),
    (3, "u", "Food", 10, D(2023, 6, 1), D(2025, 7, 31)),
]


def test_year_filter_counts_only_endpoints(spark):
    b = budgets_df(spark, CALENDAR)
    as_of = D(2025, 12, 31)
    found = {y: sorted(r.budget_id for r in views.filter_by_year(b, y, as_of).collect()) for y in (2023, 2024, 2025)}
    assert found == {2023: [2, 3], 2024: [1, 2], 2025: [3]}


def test_month_filter_ignores_years(spark):
    b = budgets_df(spark, CALENDAR)
    found = {m: sorted(r.budget_id for r in views.filter_by_month(b, m).collect()) for m in range(1, 13)}
    assert found[3] == found[4] == found[5] == [1]
    assert found[6] == found[7] == [3]
    assert all(found[m] == [] for m in (1, 2, 8, 9, 10, 11, 12))


def test_parameters_are_checked(spark):
    b = budgets_df(spark, CALENDAR)
    with pytest.raises(InvalidParameterError):
        views.filter_by_year(b, 2026, D(2025, 1, 1))
    with pytest.raises(InvalidParameterError):
        views.filter_by_month(b, 13)
    with pytest.raises(InvalidParameterError):
        views.filter_by_amount(b, 100, 50)
    assert views.filter_by_amount(b, 10, 10).count() == 3


def test_category_filter_is_exact(spark):
    b = budgets_df(
        spark,
        [(1, "u", "Groceries", 1, D(2024, 1, 1), D(2024, 1, 2)), (2, "u", "groceries", 1, D(2024, 1, 1), D(2024, 1, 2)),
         (3, "u", "Groceries ", 1, D(2024, 1, 1), D(2024, 1, 2)), (4, "u", None, 1, D(2024, 1, 1), D(2024, 1, 2))],
    )
    assert [r.budget_id for r in views.filter_by_category(b, " Groceries ").collect()] == [1]


def test_formats(spark):
    b = budgets_df(
        spark,
        [(1, "u", "x", 1234567.8, D(2024, 8, 1), D(2024, 12, 31)), (2, "u", "x", 0, None, None),
         (3, "u", "x", -1500.5, D(2024, 1, 9), D(2024, 2, 1)), (4, "u", "x", None, None, None)],
    )
    amounts = {r.budget_id: r.amount_text for r in views.format_amounts(b).collect()}
    assert amounts == {1: "1,234,567.80", 2: "0.00", 3: "-1,500.50", 4: None}
    dates = {r.budget_id: tuple(r)[1:] for r in views.format_dates(b).collect()}
    assert dates[1] == ("01-08-2024", "01-AUG-2024", "2024-08-01", "31-12-2024", "31-DEC-2024", "2024-12-31")
    assert dates[2] == (None,) * 6


def test_user_summaries_keep_exact_text(spark):
    b = budgets_df(
        spark,
        [(1, "007", "Rent", 5, D(2024, 1, 1), D(2024, 1, 2)), (2, "7", "Rent", 5, D(2024, 1, 1), D(2024, 1, 2)),
         (3, "007", None, None, D(2024, 1, 1), D(2024, 1, 2)), (4, "007", "Rent", 7, D(2024, 1, 1), D(2024, 1, 2))],
    )
    counts = {r.user_id: r.budgets for r in views.budget_count_by_user(b).collect()}
    assert counts == {"007": 3, "7": 1}
    totals = {r.category: (r.total_amount, r.total_text) for r in views.budget_total_by_category(b, "007").collect()}
    assert totals["Rent"][1] == "12.00" and totals[None] == (None, None)


def _brute_force_overlaps(rows):
    out = set()
    for a, b in itertools.combinations(rows, 2):
        if a[0] > b[0]:
            a, b = b, a
        ok = all(x is not None for x in (a[1], a[2], a[4], a[5], b[4], b[5]))
        if ok and a[1] == b[1] and a[2] == b[2] and a[4] <= a[5] and b[4] <= b[5]:
            if a[4] <= b[5] and b[4] <= a[5]:
                days = (min(a[5], b[5]) - max(a[4], b[4])).days + 1
                out.add((a[0], b[0], a[1], a[2], days))
    return out


def test_overlaps_match_brute_force(spark):
    rows = [
        (1, "u", "Food", 1, D(2024, 1, 1), D(2024, 1, 31)),
        (2, "u", "Food", 1, D(2024, 1, 31), D(2024, 3, 15)),
        (3, "u", "Food", 1, D(2024, 1, 1), D(2024, 1, 1)),
        (4, "u", "Food", 1, D(2024, 1, 1), D(2024, 12, 31)),
        (5, "u", "Food", 1, D(2024, 3, 16), D(2024, 2, 1)),
        (6, "u", "Food", 1, None, D(2024, 2, 1)),
        (7, "u", "food", 1, D(2024, 1, 1), D(2024, 1, 31)),
        (8, "v", "Food", 1, D(2024, 1, 1), D(2024, 1, 31)),
        (9, "u", None, 1, D(2024, 1, 1), D(2024, 1, 31)),
        (10, "u", "Food", 1, D(2023, 11, 20), D(2024, 1, 1)),
        (11, "u", "Food", 1, D(2024, 1, 1), D(2024, 1, 31)),
    ]
    got = {tuple(r) for r in views.budget_overlaps(budgets_df(spark, rows)).collect()}
    assert got == _brute_force_overlaps(rows)


def test_filter_view_report_gives_views_and_totals(spark):
    b = budgets_df(spark, CALENDAR + [(4, "v", "Food", 10, D(2024, 6, 1), D(2024, 6, 30))])
    report = views.filter_view_report(b, "u", D(2025, 12, 31), 2024, 6, 5, 20, "Food")
    got = sorted((r.view, r.budget_id) for r in report.views.collect())
    assert got == [("amount", 1), ("amount", 2), ("amount", 3), ("category", 1), ("category", 2), ("category", 3),
                   ("month", 3), ("year", 1), ("year", 2)]
    assert [(r.category, r.total_text) for r in report.totals.collect()] == [("Food", "30.00")]
    with pytest.raises(InvalidParameterError):
        views.filter_view_report(b, "u", D(2024, 12, 31), 2025, 6, 5, 20, "Food")
