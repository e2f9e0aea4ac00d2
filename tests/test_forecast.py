"""The spend forecast beats repeating the last month, and knows nothing of later records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendguard.operators.forecast import spend_forecast
from spendguard.sources import tables
from tests.conftest import data_dir
from tests.rows import T, expenses_df

CUTOFF = dt.date(2024, 10, 1)


def test_forecast_error_is_well_below_repeating_the_last_month(spark):
    expenses = tables.expenses(spark, data_dir("sf0.1"))
    forecast = spend_forecast(expenses, CUTOFF).cache()
    assert forecast.where("forecast is null or isnan(forecast)").isEmpty()
    assert forecast.count() == 3 * expenses.where("recorded_at < '2024-10-01'").select("user_id").distinct().count() >= 3000

    records = expenses.dropDuplicates(["ids"]).withColumn("month", F.trunc(F.to_date("expense_date"), "month"))
    actual = records.groupBy("user_id", F.col("month").alias("spend_month")).agg(F.sum("amount").alias("actual"))
    last = records.where("month = '2024-09-01' and recorded_at < '2024-10-01'").groupBy("user_id").agg(F.sum("amount").alias("last"))
    both = forecast.join(actual, ["user_id", "spend_month"], "left").join(last, "user_id", "left").na.fill(0)
    error, naive = both.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("last") - F.col("actual")))).first()
    assert error <= 0.78 * float(naive)


def test_forecast_is_the_median_month_and_ignores_records_after_the_cutoff(spark):
    rows = [(f"a{m}", "ann", 10 * m, "Food", T(2024, m, 5)) for m in range(1, 10)]  # 10 to 90
    rows += [("a1", "ann", 10, "Food", T(2024, 1, 5)), ("b", "bob", 40, "Food", T(2024, 9, 5)), ("c", "cy", 5, "Food", T(2024, 10, 5), T(2024, 9, 5))]
    rows += [("d", "dee", 60, "Food", T(2024, 6, 5))]  # once in four months
    later = [("e", "ann", 9999, "Food", T(2024, 9, 5), T(2024, 10, 1)), ("f", "eve", 1, "Food", T(2024, 10, 1))]
    found = [spend_forecast(expenses_df(spark, r), CUTOFF).collect() for r in (rows, rows + later)]
    assert sorted(found[0]) == sorted(found[1])
    assert {(r.user_id, r.spend_month.month): r.forecast for r in found[0]} == {
        (user, month): value for user, value in (("ann", 50.0), ("bob", 40.0), ("cy", 0.0), ("dee", 0.0)) for month in (10, 11, 12)
    }
