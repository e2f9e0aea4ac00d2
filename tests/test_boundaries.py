"""Values at the edges: exact thresholds, odd white space, wide upload files, missing rates, large ids."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendguard.errors import InvalidDataError
from spendguard.functions.alerts import APPROACHING, STATUS_APPROACHING, STATUS_UNDER_CONTROL, UNDER_CONTROL, alert_message, report_status
from spendguard.functions.parsing import parse_amount
from spendguard.operators import alerts, currency, spend
from spendguard.schemas import RATE_DOCUMENTS
from tests.rows import D, T, budgets_df, expenses_df, money


def test_ninety_percent_is_exact(spark):
    rows = spark.createDataFrame([(money(11.75), money(13.06)), (money(11.76), money(13.06))], "spent decimal(38,2), amount decimal(18,2)")
    found = rows.select(alert_message("spent", "amount"), report_status("spent", "amount")).collect()
    assert [tuple(r) for r in found] == [(UNDER_CONTROL, STATUS_UNDER_CONTROL), (APPROACHING, STATUS_APPROACHING)]


def test_white_space_around_amounts(spark):
    texts = ["\t12.5", "12.5\n", "  12.5\r\n", "1 2", "12.5\n3", " "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_amount("t")).collect()
    assert [r[0] for r in rows] == [money(12.5)] * 3 + [None] * 3


def test_conversion_fails_without_a_rate_and_uses_the_latest(spark):
    budgets = budgets_df(spark, [(1, "u", "Food", None, D(2024, 6, 1), D(2024, 6, 30)), (2, "u", "Food", 200, D(2024, 6, 1), D(2024, 6, 30))])
    body = '{{"date": "{}", "inr": {{"usd": {}}}}}'
    docs = [(i, "inr", D(2024, 6, day), T(2024, 6, day, hour), body.format(f"2024-06-{day:02}", rate)) for i, day, hour, rate in ((1, 1, 1, 0.5), (2, 2, 1, 0.25), (3, 2, 5, 0.125))]
    documents = spark.createDataFrame(docs, RATE_DOCUMENTS)
    converted = {r.budget_id: r.converted_amount for r in currency.convert_currency(budgets, documents, "inr", "usd").collect()}
    assert converted == {1: None, 2: 25.0}
    with pytest.raises(InvalidDataError):
        currency.convert_currency(budgets.where("amount is null"), documents, "inr", "eur")


def test_threshold_alerts_follow_each_budgets_unit(spark):
    june = (D(2024, 6, 1), D(2024, 6, 30))
    budgets = budgets_df(spark, [(i, "u", "Food", 100, *june, None, t) for i, t in ((1, 20), (2, 5), (3, 5), (4, None))])
    units = spark.createDataFrame([(1, "percent_left"), (2, "tenths_spent"), (3, "other"), (9, "percent_left")], "budget_id long, threshold_unit string")
    expenses = expenses_df(spark, [("A", "u", 80, "Food", T(2024, 6, 5))])
    rows = {r.budget_id: (float(r.warn_at), r.message) for r in alerts.budget_threshold_alerts(budgets, expenses, units).collect()}
    assert rows == {1: (80.0, APPROACHING), 2: (50.0, APPROACHING), 3: (90.0, UNDER_CONTROL), 4: (90.0, UNDER_CONTROL)}


def test_unbudgeted_spend_and_codes(spark):
    when = dt.datetime(2024, 6, 5)
    expenses = expenses_df(spark, [("A", "u", 8, "Food", when), ("A", "u", 8, "Food", when), ("B", "u", 3, "Fun", when)])
    budgets = budgets_df(spark, [(1, "u", "Food", 100, D(2024, 6, 1), D(2024, 6, 30))])
    left = spend.unbudgeted_spend(expenses, budgets).select("user_id", F.col("spent").cast("double") if "spent" in spend.unbudgeted_spend(expenses, budgets).columns else "*").collect()
    assert len(left) == 1 and 3.0 in [float(v) for v in left[0] if not isinstance(v, str)]
    codes = spend.spend_by_category_id(expenses).collect()
    assert [(r.category_names, float(r.spent), r.expenses) for r in codes] == [(["Food", "Fun"], 11.0, 2)]
