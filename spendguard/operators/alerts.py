"""Alerts: compare each budget's spend with its limit.

``budget_alerts`` is the recurring alert job's computation: in-period spend and one of three
messages per budget. ``budget_status`` is the dashboard's: all-time spend and one of three
statuses. The rest derive from these two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendguard.functions.alerts import (
    APPROACHING_RATIO,
    APPROACHING,
    EXCEEDED,
    UNDER_CONTROL,
    alert_message,
    notification_channel,
    report_status,
)
from spendguard.operators.spend import (
    budget_lifetime_spend,
    budget_period_spend,
    daily_spend,
    period_spend_rows,
)
from spendguard.schemas import BUDGET_COLUMNS, TOTAL

ALERT_COLUMNS = ["budget_id", "user_id", "category", "amount", "start_date", "end_date", "spent", "message"]


def alerts_with_budget(budgets: DataFrame, expenses: DataFrame = None, daily: DataFrame = None, unique=False) -> DataFrame:
    """All budget columns plus in-period ``spent`` and its alert ``message``."""
    spent = budget_period_spend(budgets, expenses, daily=daily, unique=unique)
    return spent.withColumn("message", alert_message("spent", "amount"))


def budget_alerts(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Every budget with its in-period spend and alert message."""
    return alerts_with_budget(budgets, expenses, unique=unique).select(*ALERT_COLUMNS)


def budget_status(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Every budget with its all-time spend (null without any) and dashboard status."""
    joined = budget_lifetime_spend(budgets, expenses, unique=unique)
    return joined.withColumn("status", report_status("spent", "budget_amount"))


def alert_outbox(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Each budget's alert message with the channel it should go out on. Nothing is sent."""
    alerts = alerts_with_budget(budgets, expenses, unique=unique)
    return alerts.select(
        "budget_id",
        "user_id",
        notification_channel("alert_preference").alias("channel"),
        "message",
    )


def alert_status_changes(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Budgets whose new alert message differs from the one stored in comments.

    These are the budgets to notify; a null comment always differs.
    """
    alerts = alerts_with_budget(budgets, expenses, unique=unique)
    return alerts.where(~F.col("comments").eqNullSafe(F.col("message"))).select(
        "budget_id",
        "user_id",
        F.col("comments").alias("previous"),
        "message",
        "spent",
        notification_channel("alert_preference").alias("channel"),
    )


def apply_alert_comments(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """The budgets table with every budget's comments replaced by its alert message."""
    alerts = alerts_with_budget(budgets, expenses, unique=unique)
    return alerts.select(*[F.col("message").alias(c) if c == "comments" else F.col(c) for c in BUDGET_COLUMNS])


def late_expense_impact(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Budgets whose alert changes once records that arrived after the budget ended are counted.

    ``spent_on_time`` counts records that reached the service by the end day; ``spent_all``
    counts every record. Both come from one pass over daily rows split by arrival day.
    """
    daily = daily_spend(expenses, by_recorded_day=True, unique=unique)
    rows = period_spend_rows(budgets, daily)
    on_time = F.when(F.col("recorded_day") <= F.col("end_date"), F.col("_contribution"))
    sums = rows.groupBy("budget_id", "user_id", "category", "amount", "end_date").agg(
        F.coalesce(F.sum(on_time), F.lit(0)).cast(TOTAL).alias("spent_on_time"),
        F.coalesce(F.sum("_contribution"), F.lit(0)).cast(TOTAL).alias("spent_all"),
    )
    labelled = sums.select(
        "budget_id",
        "user_id",
        "category",
        "spent_on_time",
        "spent_all",
        alert_message("spent_on_time", "amount").alias("message_on_time"),
        alert_message("spent_all", "amount").alias("message_all"),
    )
    return labelled.where(F.col("message_on_time") != F.col("message_all"))


def budget_burn_rate(budgets: DataFrame, expenses: DataFrame, as_of, unique: bool = False) -> DataFrame:
    """Projects each started budget's end-of-period spend from its pace so far.

    For budgets with both dates, start <= end and start <= ``as_of``: spend to date counts the
    budget's matching expenses from its start to the earlier of ``as_of`` and its end (both
    read as midnight, as for alerts); the projection scales it from the days elapsed to the
    days of the whole period, and gets the alert message it would earn. Days are counted from
    midnight to midnight, so a budget that starts on ``as_of`` has no pace yet and keeps its spend.
    """
    started = budgets.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
        & (F.col("start_date") <= F.lit(as_of))
    )
    cut = started.withColumn("_period_end", F.col("end_date")).withColumn(
        "end_date", F.least(F.col("end_date"), F.lit(as_of))
    )
    to_date = budget_period_spend(cut, expenses, unique=unique)
    elapsed = F.datediff("end_date", "start_date")
    total = F.datediff("_period_end", "start_date")
    projected = F.when(elapsed > 0, (F.col("spent") * total / F.nullif(elapsed, F.lit(0))).cast(TOTAL)).otherwise(F.col("spent"))
    return to_date.select(
        "budget_id",
        "user_id",
        "category",
        "amount",
        elapsed.cast("int").alias("elapsed_days"),
        total.cast("int").alias("total_days"),
        F.col("spent").alias("spent_to_date"),
        projected.alias("projected_spend"),
        alert_message(projected, "amount").alias("projected_message"),
    )


def budget_threshold_alerts(budgets: DataFrame, expenses: DataFrame, units: DataFrame, unique: bool = False) -> DataFrame:
    """Alerts that warn at each budget's own threshold.

    A threshold counts the percent of the limit still left, or the tenths of it spent, as
    ``units`` (budget_id, threshold_unit) says. Budgets without a threshold or a known unit
    warn at 90%.
    """
    spent = budget_period_spend(budgets, expenses, unique=unique).join(units.select("budget_id", "threshold_unit"), "budget_id", "left")
    threshold = F.col("alert_threshold").cast("decimal(12,0)")
    ratio = (
        F.when(F.col("threshold_unit") == "percent_left", (F.lit(100) - threshold) * F.lit(Decimal("0.01")))
        .when(F.col("threshold_unit") == "tenths_spent", threshold * F.lit(Decimal("0.1")))
        .cast("decimal(16,2)")
    )
    ratio = F.coalesce(ratio, F.lit(APPROACHING_RATIO).cast("decimal(16,2)"))
    return spent.select(
        "budget_id",
        "user_id",
        "category",
        "amount",
        "spent",
        (F.col("amount") * ratio).cast("decimal(38,4)").alias("warn_at"),
        alert_message("spent", "amount", ratio).alias("message"),
    )


def user_alert_summary(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Per user: budgets by alert message, total limits and total in-period spend."""
    alerts = alerts_with_budget(budgets, expenses, unique=unique)

    def count_of(message):
        return F.count(F.when(F.col("message") == message, F.lit(1)))

    return alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("budgets"),
        count_of(EXCEEDED).alias("exceeded"),
        count_of(APPROACHING).alias("approaching"),
        count_of(UNDER_CONTROL).alias("under_control"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.sum("spent").cast(TOTAL).alias("total_spent"),
    )


# Reference SQL for the alert operators (tables registered under their own names).

_ALERT_SPEND_CTE = """
e AS (SELECT DISTINCT ids, user_id, category_name, amount, expense_date, recorded_at FROM expenses),
s AS (
  SELECT b.*, CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(38,2)) AS spent
  FROM budgets b
  LEFT JOIN e ON e.user_id = b.user_id AND e.category_name = b.category
            AND e.expense_date >= CAST(b.start_date AS TIMESTAMP)
            AND e.expense_date <= CAST(b.end_date AS TIMESTAMP)
  GROUP BY ALL
),
a AS (
  SELECT *, CASE WHEN amount IS NULL THEN 'Budget is under control.'
                 WHEN spent >= amount THEN 'Budget exceeded!'
                 WHEN spent >= amount * 0.9 THEN 'Budget limit approaching!'
                 ELSE 'Budget is under control.' END AS message,
         CASE WHEN lower(trim(alert_preference)) = 'email' THEN 'email' ELSE 'console' END AS channel
  FROM s
)
"""

BUDGET_ALERTS_SQL = (
    "WITH "
    + _ALERT_SPEND_CTE
    + "SELECT budget_id, user_id, category, amount, start_date, end_date, spent, message FROM a"
)

ALERT_OUTBOX_SQL = "WITH " + _ALERT_SPEND_CTE + "SELECT budget_id, user_id, channel, message FROM a"

ALERT_STATUS_CHANGES_SQL = (
    "WITH "
    + _ALERT_SPEND_CTE
    + """SELECT budget_id, user_id, comments AS previous, message, spent, channel FROM a
WHERE comments IS DISTINCT FROM message"""
)

SCHEDULED_ALERT_REFRESH_SQL = (
    "WITH "
    + _ALERT_SPEND_CTE
    + """SELECT budget_id, user_id, category, amount, start_date, end_date, message AS comments,
       alert_threshold, alert_preference FROM a"""
)

USER_ALERT_SUMMARY_SQL = (
    "WITH "
    + _ALERT_SPEND_CTE
    + """SELECT user_id, COUNT(*) AS budgets,
       COUNT(*) FILTER (WHERE message = 'Budget exceeded!') AS exceeded,
       COUNT(*) FILTER (WHERE message = 'Budget limit approaching!') AS approaching,
       COUNT(*) FILTER (WHERE message = 'Budget is under control.') AS under_control,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(SUM(spent) AS DECIMAL(38,2)) AS total_spent
FROM a GROUP BY user_id"""
)

LATE_EXPENSE_IMPACT_SQL = """
WITH e AS (SELECT DISTINCT ids, user_id, category_name, amount, expense_date, recorded_at FROM expenses),
s AS (
  SELECT b.budget_id, b.user_id, b.category, b.amount,
         CAST(COALESCE(SUM(e.amount) FILTER (WHERE e.recorded_at < CAST(b.end_date + INTERVAL 1 DAY AS TIMESTAMP)), 0)
              AS DECIMAL(38,2)) AS spent_on_time,
         CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(38,2)) AS spent_all
  FROM budgets b
  LEFT JOIN e ON e.user_id = b.user_id AND e.category_name = b.category
            AND e.expense_date >= CAST(b.start_date AS TIMESTAMP)
            AND e.expense_date <= CAST(b.end_date AS TIMESTAMP)
  GROUP BY b.budget_id, b.user_id, b.category, b.amount
),
m AS (
  SELECT *,
    CASE WHEN amount IS NULL THEN 'Budget is under control.' WHEN spent_on_time >= amount THEN 'Budget exceeded!'
         WHEN spent_on_time >= amount * 0.9 THEN 'Budget limit approaching!' ELSE 'Budget is under control.' END
      AS message_on_time,
    CASE WHEN amount IS NULL THEN 'Budget is under control.' WHEN spent_all >= amount THEN 'Budget exceeded!'
         WHEN spent_all >= amount * 0.9 THEN 'Budget limit approaching!' ELSE 'Budget is under control.' END
      AS message_all
  FROM s
)
SELECT budget_id, user_id, category, spent_on_time, spent_all, message_on_time, message_all
FROM m WHERE message_on_time <> message_all
"""

_LIFETIME_CTE = """
e AS (SELECT DISTINCT ids, user_id, category_name, amount FROM expenses),
t AS (SELECT user_id, category_name, SUM(amount) AS spent FROM e GROUP BY user_id, category_name),
j AS (
  SELECT b.budget_id, b.user_id, b.category, b.amount AS budget_amount,
         CAST(t.spent AS DECIMAL(38,2)) AS spent, b.start_date, b.end_date, b.comments
  FROM budgets b LEFT JOIN t ON t.user_id = b.user_id AND t.category_name = b.category
),
r AS (
  SELECT *, CASE WHEN spent IS NULL OR budget_amount IS NULL THEN 'Under Control'
                 WHEN spent >= budget_amount THEN 'Exceeded'
                 WHEN spent >= budget_amount * 0.9 THEN 'Approaching'
                 ELSE 'Under Control' END AS status
  FROM j
)
"""

BUDGET_STATUS_SQL = "WITH " + _LIFETIME_CTE + "SELECT * FROM r"

BUDGET_BURN_RATE_SQL = """
WITH e AS (SELECT DISTINCT ids, user_id, category_name, amount, expense_date FROM expenses),
b AS (SELECT *, least(end_date, DATE '2024-06-15') AS cut FROM budgets
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
        AND start_date <= DATE '2024-06-15'),
s AS (
  SELECT b.budget_id, b.user_id, b.category, b.amount,
         CAST(b.cut - b.start_date AS INTEGER) AS elapsed_days,
         CAST(b.end_date - b.start_date AS INTEGER) AS total_days,
         CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(38,2)) AS spent_to_date
  FROM b LEFT JOIN e ON e.user_id = b.user_id AND e.category_name = b.category
        AND e.expense_date >= CAST(b.start_date AS TIMESTAMP) AND e.expense_date <= CAST(b.cut AS TIMESTAMP)
  GROUP BY ALL
),
p AS (SELECT *, CASE WHEN elapsed_days = 0 THEN spent_to_date ELSE
         CAST(sign(spent_to_date) * ((200 * abs(spent_to_date) * total_days + elapsed_days)::HUGEINT // (2 * elapsed_days)) AS DECIMAL(38,2)) / 100
       END::DECIMAL(38,2) AS projected_spend FROM s)
SELECT *, CASE WHEN amount IS NULL THEN 'Budget is under control.'
               WHEN projected_spend >= amount THEN 'Budget exceeded!'
               WHEN projected_spend >= amount * 0.9 THEN 'Budget limit approaching!'
               ELSE 'Budget is under control.' END AS projected_message
FROM p
"""

BUDGET_THRESHOLD_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ids, user_id, category_name, amount, expense_date FROM expenses),
s AS (
  SELECT b.budget_id, b.user_id, b.category, b.amount, b.alert_threshold AS t, u.threshold_unit AS unit,
         CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(38,2)) AS spent
  FROM budgets b LEFT JOIN threshold_units u USING (budget_id)
  LEFT JOIN e ON e.user_id = b.user_id AND e.category_name = b.category
       AND e.expense_date >= CAST(b.start_date AS TIMESTAMP) AND e.expense_date <= CAST(b.end_date AS TIMESTAMP)
  GROUP BY ALL
),
w AS (SELECT budget_id, user_id, category, amount, spent, CAST(amount * CAST(0.01 * CASE WHEN t IS NULL THEN 90
        WHEN unit = 'percent_left' THEN 100 - t WHEN unit = 'tenths_spent' THEN 10 * t ELSE 90 END AS DECIMAL(12,2)) AS DECIMAL(38,4)) AS warn_at FROM s)
SELECT budget_id, user_id, category, amount, spent, warn_at,
       CASE WHEN spent >= amount THEN 'Budget exceeded!' WHEN spent >= warn_at THEN 'Budget limit approaching!'
            ELSE 'Budget is under control.' END AS message
FROM w
"""
