"""What each user will probably spend in the months to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendguard.operators.spend import distinct_expenses

HISTORY_MONTHS = 24
SETTLED_MONTHS = 8  # after these, hardly any record of a month is still to come


def _months_between(earlier: Column, later: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def spend_forecast(expenses: DataFrame, cutoff: dt.date, months: int = 3, unique: bool = False) -> DataFrame:
    """Every user's expected spend in each of the ``months`` from ``cutoff`` (the first day of a month).

    Only records that arrived before the cutoff count. A user's forecast is the median of their monthly
    totals over up to two years, months without spend included, so single large purchases don't
    carry on. Recent totals are first scaled up by the part of a month's records that usually
    arrives later, taken from months whose records are complete.
    """
    month = F.trunc(F.to_date("expense_date"), "month")
    start = F.lit(cutoff)
    known = distinct_expenses(expenses.where(F.col("recorded_at") < start.cast("timestamp_ntz")), ["user_id", "amount", "expense_date", "recorded_at"], unique=unique)
    known = known.select("user_id", "amount", month.alias("month"), F.greatest(_months_between(month, F.col("recorded_at")), F.lit(0)).alias("delay"))
    totals = known.groupBy("user_id", "month", "delay").agg(F.sum("amount").alias("spent"), F.count(F.lit(1)).alias("records"))

    age = _months_between(F.col("month"), start)  # 1 for the month before the cutoff
    by_delay = totals.where(age >= SETTLED_MONTHS).groupBy("delay").agg(F.sum("records").alias("records"))  # one row per month of delay
    so_far = F.sum("records").over(Window.orderBy("delay"))
    arrived = by_delay.select((F.col("delay") + 1).alias("age"), (so_far / F.sum("records").over(Window.partitionBy())).alias("share"))

    monthly = totals.groupBy("user_id", "month").agg(F.sum("spent").cast("double").alias("spent")).withColumn("age", age)
    monthly = monthly.join(arrived, "age", "left").withColumn("spent", F.col("spent") / F.coalesce("share", F.lit(1.0)))
    inside = F.col("age").between(1, HISTORY_MONTHS)
    users = monthly.groupBy("user_id").agg(
        F.collect_list(F.when(inside, F.col("spent"))).alias("spent"),  # at most HISTORY_MONTHS numbers
        F.least(F.greatest(F.max("age"), F.lit(0)), F.lit(HISTORY_MONTHS)).alias("months"),
    )
    ordered = F.array_sort(F.concat("spent", F.array_repeat(F.lit(0.0), (F.col("months") - F.size("spent")).cast("int"))))
    middle = lambda i: F.get("ordered", F.floor(i).cast("int"))
    median = (middle((F.col("months") - 1) / 2) + middle(F.col("months") / 2)) / 2
    ahead = F.sequence(start, F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH"))
    return users.withColumn("ordered", ordered).select(
        "user_id", F.explode(ahead).alias("spend_month"), F.when(F.col("months") > 0, median).otherwise(0.0).alias("forecast")
    )
