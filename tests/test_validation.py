"""The ordered create and edit rules, with the service's fixed messages."""

from __future__ import annotations

from spendguard.operators import validation
from tests.rows import D, budgets_df, requests_df

AUG = (D(2024, 8, 1), D(2024, 8, 31))
SEED = [
    (1, "101", "Groceries", 500, *AUG),
    (2, "102", "Dining Out", 200, *AUG),
    (3, "101", "Entertainment", 150, *AUG),
    (4, "103", "Utilities", 300, *AUG),
    (5, "102", "Transportation", 100, *AUG),
    (999, "104", "hobbies", 100, *AUG),
]

CREATE_OK = ("2000", "Groceries", "500", "01-08-2024", "21-08-2024")
CREATE_CASES = [
    (1, (None, *CREATE_OK), "ID_EMPTY", "Budget ID cannot be empty."),
    (2, ("70", None, *CREATE_OK[1:]), "USER_EMPTY", "User ID cannot be empty."),
    (3, ("71", "2000", None, *CREATE_OK[2:]), "CATEGORY_EMPTY", "Budget category cannot be empty."),
    (4, ("72", "2000", "Groceries", None, *CREATE_OK[3:]), "AMOUNT_EMPTY", "Budget amount cannot be empty."),
    (5, ("1", *CREATE_OK), "ID_EXISTS", "Budget already exists, please enter a new Budget"),
    (6, ("73", "2000", "Groceries", "five hundred", *CREATE_OK[3:]), "AMOUNT_NOT_NUMERIC",
     "Please enter a valid number for the amount."),
    (7, ("74", "2000", "Groceries", "-500", *CREATE_OK[3:]), "AMOUNT_NOT_POSITIVE",
     "Please enter a valid number for the amount."),
    (8, ("75", "2000", "Groceries", "500", None, "21-08-2024"), "START_EMPTY", "Start date cannot be empty."),
    (9, ("76", "2000", "Groceries", "500", "01-08-2024", None), "END_EMPTY", "End date cannot be empty."),
    (10, ("77", "2000", "Groceries", "500", "21-08-2024", "01-08-2024"), "PERIOD_ORDER",
     "End date must be after the start date."),
    (11, ("78", *CREATE_OK), None, None),
    (12, ("adfk", *CREATE_OK), "ID_NOT_INTEGER", "Budget ID must be an Integer!"),
]


def test_create_rules(spark):
    requests = requests_df(spark, [(rid, *values) for rid, values, _, _ in CREATE_CASES], "create")
    got = {r.request_id: (r.error_code, r.message) for r in validation.validate_creates(requests, budgets_df(spark, SEED)).collect()}
    assert got == {rid: (code, msg) for rid, _, code, msg in CREATE_CASES}


def test_first_valid_create_of_an_id_wins(spark):
    rows = [
        (1, "80", "u", "Food", "abc", "01-08-2024", "21-08-2024"),
        (2, "80", "u", "Food", "10", "01-08-2024", "21-08-2024"),
        (3, "80", "u", "Food", "10", "01-08-2024", "21-08-2024"),
        (4, "80", "u", "Food", "-1", "01-08-2024", "21-08-2024"),
        (5, "80", None, "Food", "10", "01-08-2024", "21-08-2024"),
    ]
    got = {r.request_id: r.error_code for r in validation.validate_creates(requests_df(spark, rows, "create"), budgets_df(spark, SEED)).collect()}
    assert got == {1: "AMOUNT_NOT_NUMERIC", 2: None, 3: "ID_EXISTS", 4: "ID_EXISTS", 5: "USER_EMPTY"}


EDIT_BASE = ("1", "101", "Test_Cat", "1500", "01-09-2024", "01-10-2024")
EDIT_CASES = [
    (1, (None, *EDIT_BASE[1:]), "ID_EMPTY", "Budget ID cannot be empty."),
    (2, ("adfk", *EDIT_BASE[1:]), "ID_NOT_INTEGER", "Budget ID must be an Integer!"),
    (3, ("4242", *EDIT_BASE[1:]), "ID_NOT_FOUND", "No budget found with this ID."),
    (4, ("1", None, *EDIT_BASE[2:]), "USER_EMPTY", "User ID cannot be empty."),
    (5, ("1", "abcd", *EDIT_BASE[2:]), "USER_NOT_FOUND", "User ID provided doesn't exists!"),
    (6, ("1", "102", *EDIT_BASE[2:]), "NOT_OWNER", "User ID not associated with given budget ID"),
    (7, ("1", "101", "", *EDIT_BASE[3:]), "CATEGORY_EMPTY", "Budget category cannot be empty."),
    (8, ("1", "101", "Test_Cat", "1500abcd", *EDIT_BASE[4:]), "AMOUNT_NOT_NUMERIC", "Amount not convertible to float"),
    (9, ("1", "101", "Test_Cat", "-1500", *EDIT_BASE[4:]), "AMOUNT_NOT_POSITIVE", "Amount must be greater than zero."),
    (10, ("1", "101", "Test_Cat", "1500", "32-09-2024", "01-10-2024"), "START_INVALID", "Date format must be DD-MM-YYYY."),
    (11, ("1", "101", "Test_Cat", "1500", "01-09-2024", "41-10-2024"), "END_INVALID", "Date format must be DD-MM-YYYY."),
    (12, ("1", "101", "Test_Cat", "1500", "01-10-2024", "01-09-2024"), "PERIOD_ORDER",
     "End date must be after the start date."),
    (13, ("3", "101", "Test_Cat", "1500", "32-09-2024", "41-10-2024"), "END_INVALID", "Date format must be DD-MM-YYYY."),
    (14, EDIT_BASE, None, None),
]


def test_edit_rules(spark):
    requests = requests_df(spark, [(rid, *values) for rid, values, _, _ in EDIT_CASES], "edit")
    got = {r.request_id: (r.error_code, r.message) for r in validation.validate_edits(requests, budgets_df(spark, SEED)).collect()}
    assert got == {rid: (code, msg) for rid, _, code, msg in EDIT_CASES}


def test_latest_valid_edit_of_a_budget_wins(spark):
    rows = [(1, *EDIT_BASE), (2, *EDIT_BASE), (3, "1", "101", "X", "-1", "01-09-2024", "01-10-2024")]
    got = {r.request_id: r.error_code for r in validation.validate_edits(requests_df(spark, rows, "edit"), budgets_df(spark, SEED)).collect()}
    assert got == {1: "SUPERSEDED", 2: None, 3: "AMOUNT_NOT_POSITIVE"}


def test_flags_are_never_null(spark):
    budgets = budgets_df(spark, SEED)
    rows = [(1, "1", "101"), (2, " 2 ", "101"), (3, None, "101"), (4, "7.5", None), (5, "999", ""), (6, "4", "103")]
    edits = requests_df(spark, rows, "edit")
    owned = {r.request_id: r.owned for r in validation.budget_ownership(edits, budgets).collect()}
    assert owned == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True}
    found = {r.request_id: r.user_found for r in validation.user_exists(edits, budgets).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True}
    taken = {r.request_id: (r.budget_id, r.taken) for r in validation.budget_id_exists(requests_df(spark, rows, "create"), budgets).collect()}
    assert taken == {1: (1, True), 2: (2, True), 3: (None, False), 4: (None, False), 5: (999, True), 6: (4, True)}
