"""Spend: how much each user spent, per category, overall or inside a budget's period.

Expense records can be delivered more than once; copies share ``ids`` and are identical, so
every sum counts one row per ``ids``. That de-duplication is a shuffle hashed on ``ids``, which
is uniform even when one user holds a large share of all rows. Tables already holding one row
per ``ids`` (the ingested expense table) can skip it with ``unique=True``.

In-period spend is an interval join. Joining raw expenses to budgets on user and category alone
would compare every budget of a busy user with every one of that user's expenses. Instead,
expenses are first summed per user, category and day (map-side partial aggregation removes the
hot-user skew before the shuffle), and budgets are matched to those daily rows on user,
category and calendar month, so each budget meets at most the days of the months it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendguard.functions.parsing import day_start
from spendguard.schemas import BUDGET_COLUMNS, EXPENSE_COLUMNS, TOTAL

SPEND_KEYS = ["user_id", "category_name"]


def distinct_expenses(expenses: DataFrame, columns=None, unique: bool = False) -> DataFrame:
    """One row per ``ids`` with the requested columns; copies of a record count once.

    Copies are identical, so a ``distinct`` over the projection (which includes ``ids``) is
    exact. It plans as a hash aggregate on those columns, where de-duplicating on ``ids``
    alone would need a sort-based ``first()`` per column. Rows are hash-partitioned on ``ids``
    first: almost every id is unique, so a map-side partial aggregate would only build a hash
    table as large as its input; after the shuffle the de-duplication runs in every reducer.

    The shuffle names its number of partitions, ``spark.sql.shuffle.partitions``. Otherwise Spark
    would merge them by their compressed size, and one task would hold many times as many ids.
    """
    cols = list(dict.fromkeys(["ids", *(columns or EXPENSE_COLUMNS)]))
    projected = expenses.select(*cols)
    if unique:
        return projected
    return projected.repartition(int(expenses.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ids").distinct()


def daily_spend(expenses: DataFrame, by_recorded_day: bool = False, unique: bool = False) -> DataFrame:
    """Spend per user, category name and day.

    ``day_spent`` sums the whole day; ``midnight_spent`` only records stamped exactly at
    00:00:00, which is all that counts on a budget's last day. With ``by_recorded_day`` the
    rows are also split by the day the records reached the service.
    """
    cols = ["user_id", "category_name", "amount", "expense_date"]
    if by_recorded_day:
        cols.append("recorded_at")
    e = distinct_expenses(expenses, cols, unique=unique)
    day = F.to_date("expense_date")
    keys = [F.col("user_id"), F.col("category_name"), day.alias("spend_day")]
    if by_recorded_day:
        keys.append(F.to_date("recorded_at").alias("recorded_day"))
    at_midnight = F.col("expense_date") == day_start(day)
    return e.groupBy(*keys).agg(
        F.sum("amount").alias("day_spent"),
        F.sum(F.when(at_midnight, F.col("amount"))).alias("midnight_spent"),
    )


def _budget_months(budgets: DataFrame) -> DataFrame:
    """Budgets with one row per calendar month their period touches.

    A budget without both dates, or ending before it starts, keeps one row with a null month,
    so it still appears (with zero spend) after the left join.
    """
    valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (
        F.col("start_date") <= F.col("end_date")
    )
    months = F.when(
        valid,
        F.sequence(
            F.trunc("start_date", "month"),
            F.trunc("end_date", "month"),
            F.expr("INTERVAL 1 MONTH"),
        ),
    )
    return budgets.withColumn("_month", F.explode_outer(months))


def period_spend_rows(budgets: DataFrame, daily: DataFrame, value_columns=("day_spent", "midnight_spent")) -> DataFrame:
    """Budgets left-joined to the daily spend rows inside their periods, before summing.

    Adds ``_contribution``: the day's spend, or on the budget's last day only what was spent
    at midnight, because the end date is read as its midnight.
    """
    d = daily.select(
        F.col("user_id").alias("_d_user"),
        F.col("category_name").alias("_d_category"),
        F.trunc("spend_day", "month").alias("_d_month"),
        *[c for c in daily.columns if c not in SPEND_KEYS],
    )
    b = _budget_months(budgets)
    cond = (
        (b["user_id"] == d["_d_user"])
        & (b["category"] == d["_d_category"])
        & (b["_month"] == d["_d_month"])
        & (d["spend_day"] >= b["start_date"])
        & (d["spend_day"] <= b["end_date"])
    )
    day_value, midnight_value = value_columns
    contribution = F.when(F.col("spend_day") == F.col("end_date"), F.col(midnight_value)).otherwise(
        F.col(day_value)
    )
    return b.join(d, cond, "left").withColumn("_contribution", contribution)


def budget_period_spend(
    budgets: DataFrame,
    expenses: DataFrame | None = None,
    daily: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Every budget with ``spent``: its matching expenses from start to end, both read as midnight.

    Matching is exact on user_id and category name. Budgets without matching spend, without
    both dates, or ending before they start get 0. All budget columns are kept.
    """
    if daily is None:
        daily = daily_spend(expenses, unique=unique)
    rows = period_spend_rows(budgets, daily)
    return rows.groupBy(*budgets.columns).agg(
        F.coalesce(F.sum("_contribution"), F.lit(0)).cast(TOTAL).alias("spent")
    )


def spend_by_user_category(expenses: DataFrame, unique: bool = False) -> DataFrame:
    """All-time spend per exact (user_id, category_name); refunds reduce it."""
    e = distinct_expenses(expenses, ["user_id", "category_name", "amount"], unique=unique)
    return e.groupBy(*SPEND_KEYS).agg(F.sum("amount").cast(TOTAL).alias("spent"))


def budget_lifetime_spend(budgets: DataFrame, expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Every budget joined to the all-time spend of its user and category; null without any.

    Budgets that share user and category each carry the same full spend.
    """
    spend = spend_by_user_category(expenses, unique=unique).withColumnRenamed("category_name", "category")
    joined = budgets.join(spend, ["user_id", "category"], "left")
    return joined.select(
        "budget_id",
        "user_id",
        "category",
        F.col("amount").alias("budget_amount"),
        "spent",
        "start_date",
        "end_date",
        "comments",
    )


def _as_timestamp(value) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return day_start(F.lit(value))
    return day_start(F.to_date(F.lit(value)))


def expenses_in_period(
    expenses: DataFrame,
    user_id: str,
    category: str,
    start,
    end,
    unique: bool = False,
) -> DataFrame:
    """One user's distinct expenses in one category from start to end, both read as midnight.

    The filters are plain comparisons on stored columns, so they reach the Parquet scan.
    """
    e = expenses.where(
        (F.col("user_id") == F.lit(user_id))
        & (F.col("category_name") == F.lit(category))
        & (F.col("expense_date") >= _as_timestamp(start))
        & (F.col("expense_date") <= _as_timestamp(end))
    )
    return distinct_expenses(e, EXPENSE_COLUMNS, unique=unique)


def total_expenses(expenses: DataFrame, user_id: str, category: str, start, end, unique: bool = False) -> DataFrame:
    """One row: the total of ``expenses_in_period``, null when nothing matches."""
    rows = expenses_in_period(expenses, user_id, category, start, end, unique=unique)
    return rows.agg(F.sum("amount").cast(TOTAL).alias("total"))


def monthly_spend_by_category(expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Spend, record count and spender count per calendar month and exact category name."""
    e = distinct_expenses(expenses, ["user_id", "category_name", "amount", "expense_date"], unique=unique)
    return e.groupBy(
        F.trunc(F.to_date("expense_date"), "month").alias("spend_month"), "category_name"
    ).agg(
        F.sum("amount").cast(TOTAL).alias("spent"),
        F.count("ids").alias("expenses"),
        F.countDistinct("user_id").alias("users"),
    )


def unbudgeted_spend(expenses: DataFrame, budgets: DataFrame, unique: bool = False) -> DataFrame:
    """All-time spend of (user, category name) pairs that no budget names exactly.

    Reports never show this spend, because they start from budgets.
    """
    e = distinct_expenses(expenses, ["user_id", "category_name", "amount", "expense_date"], unique=unique)
    groups = e.groupBy(*SPEND_KEYS).agg(
        F.sum("amount").cast(TOTAL).alias("spent"),
        F.count("ids").alias("expense_count"),
        F.min("expense_date").alias("first_expense"),
        F.max("expense_date").alias("last_expense"),
    )
    budgeted = budgets.select(F.col("user_id"), F.col("category").alias("category_name")).where(
        F.col("category_name").isNotNull()
    )
    return groups.join(budgeted, SPEND_KEYS, "left_anti")


def duplicate_expense_report(expenses: DataFrame) -> DataFrame:
    """Expense ids held by two or more rows, with how many copies exist.

    Copies are identical, so grouping by the id together with the reported columns is exact and
    stays a hash aggregate; rows are hash-partitioned on ``ids`` first (see ``distinct_expenses``).
    """
    return (
        expenses.select("ids", "user_id", "amount", "expense_date")
        .repartition("ids")
        .groupBy("ids", "user_id", "amount", "expense_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("ids", "copies", "user_id", "amount", "expense_date")
    )


def spend_by_category_id(expenses: DataFrame, unique: bool = False) -> DataFrame:
    """All-time spend per category code, with every name the code was used under."""
    rows = distinct_expenses(expenses, ["category_id", "category_name", "amount"], unique=unique)
    return rows.groupBy("category_id").agg(
        F.array_sort(F.collect_set("category_name")).alias("category_names"),
        F.sum("amount").cast(TOTAL).alias("spent"),
        F.count(F.lit(1)).alias("expenses"),
    )


def category_code_conflicts(expenses: DataFrame, unique: bool = False) -> DataFrame:
    """Category codes used with more than one category name, one row per code and name.

    Budgets match expenses by name, never by code, because of these.
    """
    e = distinct_expenses(expenses, ["category_id", "category_name", "amount"], unique=unique)
    per_name = e.groupBy("category_id", "category_name").agg(
        F.count("ids").alias("expenses"), F.sum("amount").cast(TOTAL).alias("spent")
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("category_id"))
    shared = per_name.where("category_id is not null").withColumn("names", names).where("names > 1")
    return shared.select("category_id", "category_name", "names", "expenses", "spent")


# Reference SQL over tables registered under their own names, used to test the operators above.
# Each states what the operator returns in plain SQL, with no attention to how it scales.

DISTINCT_EXPENSES_CTE = """
e AS (SELECT DISTINCT ids, user_id, category_name, amount, expense_date, recorded_at FROM expenses)
"""

BUDGET_PERIOD_SPEND_SQL = (
    "WITH "
    + DISTINCT_EXPENSES_CTE
    + """
SELECT b.budget_id, b.user_id, b.category, b.amount, b.start_date, b.end_date,
       CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(38,2)) AS spent
FROM budgets b
LEFT JOIN e ON e.user_id = b.user_id AND e.category_name = b.category
          AND e.expense_date >= CAST(b.start_date AS TIMESTAMP)
          AND e.expense_date <= CAST(b.end_date AS TIMESTAMP)
GROUP BY b.budget_id, b.user_id, b.category, b.amount, b.start_date, b.end_date
"""
)

SPEND_BY_USER_CATEGORY_SQL = (
    "WITH "
    + DISTINCT_EXPENSES_CTE
    + """
SELECT user_id, category_name, CAST(SUM(amount) AS DECIMAL(38,2)) AS spent
FROM e GROUP BY user_id, category_name
"""
)

BUDGET_LIFETIME_SPEND_SQL = (
    "WITH "
    + DISTINCT_EXPENSES_CTE
    + """,
s AS (SELECT user_id, category_name, SUM(amount) AS spent FROM e GROUP BY user_id, category_name)
SELECT b.budget_id, b.user_id, b.category, b.amount AS budget_amount,
       CAST(s.spent AS DECIMAL(38,2)) AS spent, b.start_date, b.end_date, b.comments
FROM budgets b LEFT JOIN s ON s.user_id = b.user_id AND s.category_name = b.category
"""
)

EXPENSES_IN_PERIOD_SQL = """
SELECT DISTINCT * FROM expenses
WHERE user_id = 'CORP-CARD-0042' AND category_name = 'Travel'
  AND expense_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND expense_date <= TIMESTAMP '2024-06-30 00:00:00'
"""

TOTAL_EXPENSES_SQL = """
SELECT CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM (SELECT DISTINCT ids, amount FROM expenses
      WHERE user_id = 'CORP-CARD-0042' AND category_name = 'Travel'
        AND expense_date >= TIMESTAMP '2024-01-01 00:00:00'
        AND expense_date <= TIMESTAMP '2024-06-30 00:00:00') t
"""

MONTHLY_SPEND_BY_CATEGORY_SQL = (
    "WITH "
    + DISTINCT_EXPENSES_CTE
    + """
SELECT CAST(date_trunc('month', expense_date) AS DATE) AS spend_month, category_name,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS spent, COUNT(ids) AS expenses,
       COUNT(DISTINCT user_id) AS users
FROM e GROUP BY 1, 2
"""
)

UNBUDGETED_SPEND_SQL = (
    "WITH "
    + DISTINCT_EXPENSES_CTE
    + """
SELECT user_id, category_name, CAST(SUM(amount) AS DECIMAL(38,2)) AS spent,
       COUNT(ids) AS expense_count, MIN(expense_date) AS first_expense, MAX(expense_date) AS last_expense
FROM e
WHERE NOT EXISTS (SELECT 1 FROM budgets b WHERE b.user_id = e.user_id AND b.category = e.category_name)
GROUP BY user_id, category_name
"""
)

CATEGORY_CODE_CONFLICTS_SQL = (
    "WITH "
    + DISTINCT_EXPENSES_CTE.replace("expense_date, recorded_at", "expense_date, recorded_at, category_id")
    + """,
p AS (SELECT category_id, category_name, COUNT(ids) AS expenses, CAST(SUM(amount) AS DECIMAL(38,2)) AS spent
      FROM e GROUP BY category_id, category_name),
n AS (SELECT category_id, COUNT(*) AS names FROM p GROUP BY category_id HAVING COUNT(*) > 1)
SELECT p.category_id, p.category_name, n.names, p.expenses, p.spent FROM p JOIN n USING (category_id)
"""
)

DUPLICATE_EXPENSE_REPORT_SQL = """
SELECT ids, COUNT(*) AS copies, ANY_VALUE(user_id) AS user_id, ANY_VALUE(amount) AS amount,
       ANY_VALUE(expense_date) AS expense_date
FROM expenses GROUP BY ids HAVING COUNT(*) >= 2
"""

__all__ = [
    "BUDGET_COLUMNS",
    "budget_lifetime_spend",
    "budget_period_spend",
    "category_code_conflicts",
    "daily_spend",
    "distinct_expenses",
    "duplicate_expense_report",
    "expenses_in_period",
    "monthly_spend_by_category",
    "period_spend_rows",
    "spend_by_user_category",
    "total_expenses",
    "unbudgeted_spend",
]

SPEND_BY_CATEGORY_ID_SQL = """
SELECT category_id, list_sort(list(DISTINCT category_name)) AS category_names,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS spent, COUNT(*) AS expenses
FROM (SELECT DISTINCT ids, category_id, category_name, amount FROM expenses) e
GROUP BY category_id
"""
