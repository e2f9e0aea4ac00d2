"""Spend that budgets miss because its category is spelled differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendguard.functions.alerts import alert_message
from spendguard.operators.spend import daily_spend, period_spend_rows
from spendguard.schemas import TOTAL


def category_spelling_impact(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Budgets with in-period expenses whose category differs only in capitals or spaces around it.

    ``spent`` is what the alert counts, ``missed`` what it leaves out, and ``message_if_fixed``
    the alert for both together. ``spellings`` lists the other forms as stored.
    """
    usual = lambda c: F.lower(F.trim(c))
    daily = daily_spend(expenses, unique=unique).withColumn("spelling", F.col("category_name"))
    keyed = budgets.select(
        "budget_id", "user_id", usual("category").alias("category"), F.col("category").alias("stored"), "amount", "start_date", "end_date"
    )
    rows = period_spend_rows(keyed, daily.withColumn("category_name", usual("category_name")))
    value, differs = F.col("_contribution"), F.col("spelling") != F.col("stored")
    sums = (
        rows.where(value.isNotNull())
        .groupBy("budget_id", "user_id", "stored", "amount")
        .agg(
            F.sort_array(F.collect_set(F.when(differs, F.col("spelling")))).alias("spellings"),
            F.coalesce(F.sum(F.when(~differs, value)), F.lit(0)).cast(TOTAL).alias("spent"),
            F.sum(F.when(differs, value)).cast(TOTAL).alias("missed"),
        )
        .where("missed is not null")
    )
    return sums.select(
        "budget_id",
        "user_id",
        F.col("stored").alias("category"),
        "spellings",
        "spent",
        "missed",
        alert_message("spent", "amount").alias("message"),
        alert_message((F.col("spent") + F.col("missed")).cast(TOTAL), "amount").alias("message_if_fixed"),
    )


CATEGORY_SPELLING_IMPACT_SQL = """
WITH e AS (SELECT DISTINCT ids, user_id, category_name, amount, expense_date FROM expenses),
s AS (
  SELECT b.budget_id, b.user_id, b.category, b.amount,
         list_sort(list(DISTINCT e.category_name) FILTER (WHERE e.category_name <> b.category)) AS spellings,
         CAST(COALESCE(SUM(e.amount) FILTER (WHERE e.category_name = b.category), 0) AS DECIMAL(38,2)) AS spent,
         CAST(SUM(e.amount) FILTER (WHERE e.category_name <> b.category) AS DECIMAL(38,2)) AS missed
  FROM budgets b JOIN e ON e.user_id = b.user_id AND lower(trim(e.category_name)) = lower(trim(b.category))
       AND e.expense_date >= CAST(b.start_date AS TIMESTAMP) AND e.expense_date <= CAST(b.end_date AS TIMESTAMP)
  GROUP BY ALL
)
SELECT budget_id, user_id, category, spellings, spent, missed,
       CASE WHEN spent >= amount THEN 'Budget exceeded!' WHEN 10 * spent >= 9 * amount THEN 'Budget limit approaching!'
            ELSE 'Budget is under control.' END AS message,
       CASE WHEN spent + missed >= amount THEN 'Budget exceeded!' WHEN 10 * (spent + missed) >= 9 * amount THEN 'Budget limit approaching!'
            ELSE 'Budget is under control.' END AS message_if_fixed
FROM s WHERE missed IS NOT NULL
"""
