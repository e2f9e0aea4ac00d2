"""Cleaning and loading uploaded budget rows."""

from __future__ import annotations

import pytest

from spendguard.errors import MissingRequiredColumnsError
from spendguard.operators import cleaning
from tests.rows import D, budgets_df, import_df

SAMPLE = [
    (2, "101", "1001", "Groceries", "500", "01-08-2024", "31-08-2024", "Weekly groceries", "5", "Email"),
    (3, "102", "1002", "Utilities", "300", "15-08-2024", "30-08-2024", "Monthly bills", "10", "SMS"),
    (4, "103", "1003", "Rent", "1500", "01-09-2024", "30-09-2024", "Monthly rent", "3", "Email"),
]


def test_sample_file_loads_completely(spark):
    result = cleaning.import_budgets(import_df(spark, SAMPLE), budgets_df(spark, []))
    assert result.rejects.count() == 0
    rows = {r.budget_id: r for r in result.budgets.collect()}
    assert sorted(rows) == [101, 102, 103]
    assert rows[101].start_date == D(2024, 8, 1) and rows[103].alert_threshold == 3


# Deliberately malformed upload rows, made up for this test.
DIRTY = [
    (10, "1", "u", "Food", None, "01-01-2024", "31-01-2024"),
    (11, "2", "u", "Food", "0", "01-01-2024", "31-01-2024"),
    (12, "3", "u", "Food", "-5", "01-01-2024", "31-01-2024"),
    (13, "4", "u", "Food", "0.001", "01-01-2024", "31-01-2024"),
    (14, "5", "u", "Food", "nan", "01-01-2024", "31-01-2024"),
    (15, "6", "u", "Food", "abc", "01-01-2024", "31-01-2024"),
    (16, "7", "u", "Food", "10", "31-02-2024", "31-03-2024"),
    (17, "8", "u", "Food", "10", "01-08-24", "31-08-2024"),
    (18, "9", "u", "Food", "10", "01-01-2024", "01-01-2024"),
    (19, "10", "u", "Food", "10", "02-01-2024", "01-01-2024"),
    (20, "500", "u", "Food", "10", "01-01-2024", "31-01-2024"),
    (21, "11", "u", "Food", "10", "01-01-2024", "31-01-2024"),
    (22, "11", "u", "Food", "12", "01-01-2024", "31-01-2024"),
    (23, "12", "007", "Food", " 300 ", "1-8-2024", "31-8-2024"),
    (24, "x12", "u", "Food", "10", "01-01-2024", "31-01-2024"),
    (25, "13", "u", "Food", "1e3", "01-01-2024", "31-01-2024", "", "ten", ""),
    (26, "14", "u", "Food", "1,250.00", "01-01-2024", "31-01-2024"),
    (27, "15", "u", "", "10", "01-01-2024", "31-01-2024"),
    (28, "16", "u", "Food", "10", " 01-01-2024", "31-01-2024"),
]
EXPECTED_REASONS = {
    10: "MISSING_REQUIRED", 11: "AMOUNT_INVALID", 12: "AMOUNT_INVALID", 13: "AMOUNT_INVALID",
    14: "AMOUNT_INVALID", 15: "AMOUNT_INVALID", 16: "DATE_INVALID", 17: "DATE_INVALID",
    18: "PERIOD_ORDER", 19: "PERIOD_ORDER", 20: "ID_EXISTS", 21: "ID_REPEATED", 22: "ID_REPEATED",
    24: "ID_NOT_INTEGER", 26: "AMOUNT_INVALID", 27: "MISSING_REQUIRED", 28: "DATE_INVALID",
}


def test_dirty_rows_are_rejected_with_first_reason(spark):
    existing = budgets_df(spark, [(500, "x", "Rent", 1, D(2024, 1, 1), D(2024, 1, 2))])
    rows = import_df(spark, DIRTY + DIRTY[:3])
    result = cleaning.import_budgets(rows, existing)
    reasons = {r.line_no: r.reason for r in result.rejects.collect()}
    assert reasons == EXPECTED_REASONS
    loaded = {r.budget_id: r for r in result.budgets.collect()}
    assert set(loaded) == {500, 12, 13}
    assert loaded[12].user_id == "007" and float(loaded[12].amount) == 300.0 and loaded[12].start_date == D(2024, 8, 1)
    assert (loaded[13].comments, loaded[13].alert_threshold, loaded[13].alert_preference) == ("NA", 1, "NA")
    assert float(loaded[13].amount) == 1000.0
    distinct_rows = len(DIRTY)
    assert result.rejects.count() + (result.budgets.count() - 1) == distinct_rows


def test_missing_required_column_fails_the_job(spark):
    rows = import_df(spark, SAMPLE).drop("category")
    with pytest.raises(MissingRequiredColumnsError) as err:
        cleaning.clean_required_fields(rows)
    assert err.value.missing == ["category"]
    with pytest.raises(MissingRequiredColumnsError):
        cleaning.import_budgets(rows, budgets_df(spark, []))


def test_absent_optional_columns_get_defaults(spark):
    rows = import_df(spark, SAMPLE).drop("comments", "alert_threshold", "alert_preference")
    got = {r.line_no: tuple(r)[2:] for r in cleaning.clean_fill_defaults(rows).collect()}
    assert got == {2: ("NA", 1, "NA"), 3: ("NA", 1, "NA"), 4: ("NA", 1, "NA")}


def test_each_step_keeps_copies(spark):
    rows = import_df(spark, SAMPLE + SAMPLE[:1])
    assert cleaning.clean_required_fields(rows).count() == 4
    assert cleaning.clean_positive_amount(rows).count() == 4
    assert cleaning.clean_period_order(rows).count() == 4
