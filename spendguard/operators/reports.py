"""The spending dashboard's datasets: the null-free status report and the three chart tables.

All of them start from budgets, so spend with no budget never appears, and budgets sharing a
user and category each carry the full spend of that pair (``unbudgeted_spend`` and
``spend_by_user_category`` give the true totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendguard.functions.formatting import REPORT_TIMESTAMP
from spendguard.operators.alerts import budget_status
from spendguard.operators.spend import budget_lifetime_spend
from spendguard.schemas import TOTAL

EPOCH_TEXT = "1970-01-01 00:00:00"


def status_report(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """The dashboard report: one row per budget, no nulls.

    The status is decided on raw values first; then ids and text become strings ('' for null),
    amounts become doubles (0.0 for null) and dates become 'yyyy-MM-dd HH:mm:ss' text, with
    the 1970 epoch for a missing date.
    """
    return status_report_from(budget_status(budgets, expenses, unique=unique))


def status_report_from(s: DataFrame) -> DataFrame:
    """The null-free report from ``budget_status`` rows (computed once, possibly stored)."""

    def stamp(c):
        return F.coalesce(F.date_format(F.col(c).cast("timestamp_ntz"), REPORT_TIMESTAMP), F.lit(EPOCH_TEXT))

    return s.select(
        F.col("budget_id").cast("string").alias("budget_id"),
        F.coalesce(F.col("user_id"), F.lit("")).alias("user_id"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        F.coalesce(F.col("budget_amount").cast("double"), F.lit(0.0)).alias("budget_amount"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("spent"),
        stamp("start_date").alias("start_date"),
        stamp("end_date").alias("end_date"),
        F.coalesce(F.col("comments"), F.lit("")).alias("comments"),
        "status",
    )


def audit_null_dates(budgets: DataFrame) -> DataFrame:
    """Budgets missing a start or end date; the report shows them with placeholder dates."""
    return budgets.where(F.col("start_date").isNull() | F.col("end_date").isNull()).select(
        "budget_id", "user_id", "category", "start_date", "end_date"
    )


def _zero_filled(lifetime: DataFrame) -> DataFrame:
    return lifetime.withColumn("spent", F.coalesce(F.col("spent"), F.lit(0)).cast(TOTAL))


def spend_share_by_category(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Per budget category: summed spend and its share of all budgets' spend (pie chart data).

    The grand total is a scalar subquery, evaluated once and inlined as a value, so no row is
    paired with another and no single task sees every category.
    """
    return spend_share_from(budget_lifetime_spend(budgets, expenses, unique=unique))


def spend_share_from(lifetime: DataFrame) -> DataFrame:
    """Pie chart data from per-budget lifetime spend rows."""
    per_category = (
        _zero_filled(lifetime)
        .groupBy("category")
        .agg(F.sum("spent").cast(TOTAL).alias("spent"))
    )
    grand_total = per_category.agg(F.sum("spent")).scalar()
    share = F.when(grand_total != 0, F.col("spent").cast("double") / grand_total.cast("double"))
    return per_category.select("category", "spent", share.alias("share"))


def budget_vs_spent_by_category(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Per budget category: total limits and total spend (bar chart data)."""
    return budget_vs_spent_from(budget_lifetime_spend(budgets, expenses, unique=unique))


def budget_vs_spent_from(lifetime: DataFrame) -> DataFrame:
    """Bar chart data from per-budget lifetime spend rows."""
    return (
        _zero_filled(lifetime)
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("budget_amount"), F.lit(0)).cast(TOTAL).alias("budgeted"),
            F.sum("spent").cast(TOTAL).alias("spent"),
        )
    )


def spending_trend(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """One point per budget: start date, category and all-time spend (trend chart data)."""
    return spending_trend_from(budget_lifetime_spend(budgets, expenses, unique=unique))


def spending_trend_from(lifetime: DataFrame) -> DataFrame:
    """Trend chart data from per-budget lifetime spend rows."""
    return _zero_filled(lifetime).select("budget_id", "start_date", "category", "spent")


# Reference SQL for the report datasets.

_PER_BUDGET_CTE = """
e AS (SELECT DISTINCT ids, user_id, category_name, amount FROM expenses),
t AS (SELECT user_id, category_name, SUM(amount) AS spent FROM e GROUP BY user_id, category_name),
p AS (
  SELECT b.budget_id, b.start_date, b.category, b.amount,
         CAST(COALESCE(t.spent, 0) AS DECIMAL(38,2)) AS spent
  FROM budgets b LEFT JOIN t ON t.user_id = b.user_id AND t.category_name = b.category
)
"""

SPEND_SHARE_BY_CATEGORY_SQL = (
    "WITH "
    + _PER_BUDGET_CTE
    + """,
c AS (SELECT category, CAST(SUM(spent) AS DECIMAL(38,2)) AS spent FROM p GROUP BY category)
SELECT category, spent,
       CASE WHEN (SELECT SUM(spent) FROM c) <> 0
            THEN CAST(spent AS DOUBLE) / CAST((SELECT SUM(spent) FROM c) AS DOUBLE) END AS share
FROM c"""
)

BUDGET_VS_SPENT_BY_CATEGORY_SQL = (
    "WITH "
    + _PER_BUDGET_CTE
    + """SELECT category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS budgeted,
       CAST(SUM(spent) AS DECIMAL(38,2)) AS spent FROM p GROUP BY category"""
)

SPENDING_TREND_SQL = "WITH " + _PER_BUDGET_CTE + "SELECT budget_id, start_date, category, spent FROM p"

AUDIT_NULL_DATES_SQL = """
SELECT budget_id, user_id, category, start_date, end_date FROM budgets
WHERE start_date IS NULL OR end_date IS NULL
"""

STATUS_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ids, user_id, category_name, amount FROM expenses),
t AS (SELECT user_id, category_name, SUM(amount) AS spent FROM e GROUP BY user_id, category_name),
j AS (
  SELECT b.*, CAST(t.spent AS DECIMAL(38,2)) AS raw_spent
  FROM budgets b LEFT JOIN t ON t.user_id = b.user_id AND t.category_name = b.category
)
SELECT CAST(budget_id AS VARCHAR) AS budget_id, COALESCE(user_id, '') AS user_id,
       COALESCE(category, '') AS category,
       COALESCE(CAST(amount AS DOUBLE), 0.0) AS budget_amount,
       COALESCE(CAST(raw_spent AS DOUBLE), 0.0) AS spent,
       COALESCE(strftime(start_date, '%Y-%m-%d %H:%M:%S'), '1970-01-01 00:00:00') AS start_date,
       COALESCE(strftime(end_date, '%Y-%m-%d %H:%M:%S'), '1970-01-01 00:00:00') AS end_date,
       COALESCE(comments, '') AS comments,
       CASE WHEN raw_spent IS NULL OR amount IS NULL THEN 'Under Control'
            WHEN raw_spent >= amount THEN 'Exceeded'
            WHEN raw_spent >= amount * 0.9 THEN 'Approaching'
            ELSE 'Under Control' END AS status
FROM j
"""
