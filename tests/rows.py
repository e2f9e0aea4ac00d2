"""Builders for small, hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendguard.schemas import BUDGET_IMPORT, BUDGET_REQUESTS, BUDGETS, EXPENSES

D = dt.date
T = dt.datetime


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def budgets_df(spark, rows):
    """Rows of (budget_id, user_id, category, amount, start, end[, comments, threshold, preference])."""
    full = []
    for r in rows:
        r = list(r) + [None] * (9 - len(r))
        r[3] = money(r[3])
        full.append(tuple(r))
    return spark.createDataFrame(full, BUDGETS)


def expenses_df(spark, rows):
    """Rows of (ids, user_id, amount, category_name, expense_date[, recorded_at])."""
    full = []
    for r in rows:
        ids, user, amount, cat, when = r[:5]
        recorded = r[5] if len(r) > 5 else when
        full.append((ids, user, money(amount), "CAT", cat, when, None, 0, recorded))
    return spark.createDataFrame(full, EXPENSES)


def requests_df(spark, rows, request_type):
    """Rows of (request_id, budget_id, user_id, category, amount, start, end[, comments, threshold, pref])."""
    full = []
    for r in rows:
        r = list(r) + [None] * (10 - len(r))
        full.append((r[0], T(2024, 1, 1), request_type, *r[1:10]))
    return spark.createDataFrame(full, BUDGET_REQUESTS)


def import_df(spark, rows):
    """Rows of (line_no, budget_id, user_id, category, amount, start, end[, comments, threshold, pref])."""
    full = []
    for r in rows:
        r = list(r) + [None] * (10 - len(r))
        full.append(("upload.csv", r[0], *r[1:10]))
    return spark.createDataFrame(full, BUDGET_IMPORT)
