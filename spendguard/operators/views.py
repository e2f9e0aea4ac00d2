"""Views over budgets: listings, lookups, filters, per-user summaries and display formats.

Filters are plain comparisons on stored columns where the semantics allow, so Catalyst pushes
them into the Parquet scan. Year and month filters compare extracted parts and cannot be pushed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendguard.errors import InvalidParameterError
from spendguard.functions.formatting import amount_text, date_dmon, date_dmy, date_iso
from spendguard.functions.parsing import parse_budget_id
from spendguard.operators.lookups import rows_with_keys
from spendguard.schemas import BUDGETS, CORE_COLUMNS, MONEY, TOTAL


def list_budgets(budgets: DataFrame) -> DataFrame:
    """Every budget's six core columns."""
    return budgets.select(*CORE_COLUMNS)


def budgets_for_user(budgets: DataFrame, user_id: str) -> DataFrame:
    """One user's budgets, core columns; the user id is matched exactly."""
    return budgets.where(F.col("user_id") == F.lit(user_id)).select(*CORE_COLUMNS)


def _for_user(budgets: DataFrame, user_id: str | None) -> DataFrame:
    return budgets if user_id is None else budgets.where(F.col("user_id") == F.lit(user_id))


def requested_ids(requests: DataFrame, request_type: str = "edit") -> DataFrame:
    """The budget ids named by requests of one type, parsed; unparseable ids are left out."""
    return (
        requests.where(F.col("request_type") == request_type)
        .select(parse_budget_id("budget_id").alias("budget_id"))
        .where(F.col("budget_id").isNotNull())
    )


def budget_by_id(budgets: DataFrame, ids: DataFrame) -> DataFrame:
    """The budgets whose id appears in ``ids`` (once each): core columns and comments."""
    return rows_with_keys(budgets, ids, ["budget_id"]).select(*CORE_COLUMNS, "comments")


def normalize_budgets(raw: DataFrame) -> DataFrame:
    """Budgets as a database delivers them, turned into the working schema.

    Column names are matched without regard to case and lower-cased; ids and thresholds become
    integers, amounts two-place decimals, timestamps their date. Columns the source lacks
    (older, narrower table layouts) are added as nulls.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for field in BUDGETS.fields:
        source = by_lower.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{source}`")
        if field.name in ("start_date", "end_date"):
            c = F.to_date(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _check_year(year: int, as_of: dt.date) -> None:
    if year > as_of.year:
        raise InvalidParameterError(f"year {year} is after {as_of.year}")


def _check_month(month: int) -> None:
    if not 1 <= month <= 12:
        raise InvalidParameterError(f"month {month} is not between 1 and 12")


def _check_range(lo, hi) -> None:
    if Decimal(str(hi)) < Decimal(str(lo)):
        raise InvalidParameterError(f"maximum {hi} is below minimum {lo}")


def filter_by_year(budgets: DataFrame, year: int, as_of: dt.date, user_id: str | None = None) -> DataFrame:
    """Budgets starting or ending in ``year``; only the two endpoints count. Future years are refused."""
    _check_year(year, as_of)
    b = _for_user(budgets, user_id)
    return b.where((F.year("start_date") == year) | (F.year("end_date") == year)).select(*CORE_COLUMNS)


def filter_by_month(budgets: DataFrame, month: int, user_id: str | None = None) -> DataFrame:
    """Budgets whose start and end month numbers enclose ``month``; years are ignored."""
    _check_month(month)
    b = _for_user(budgets, user_id)
    return b.where(F.lit(month).between(F.month("start_date"), F.month("end_date"))).select(*CORE_COLUMNS)


def filter_by_amount(budgets: DataFrame, minimum, maximum, user_id: str | None = None) -> DataFrame:
    """Budgets with minimum <= amount <= maximum, compared as exact decimals."""
    _check_range(minimum, maximum)
    lo, hi = F.lit(Decimal(str(minimum))).cast(MONEY), F.lit(Decimal(str(maximum))).cast(MONEY)
    b = _for_user(budgets, user_id)
    return b.where(F.col("amount").between(lo, hi)).select(*CORE_COLUMNS)


def filter_by_category(budgets: DataFrame, category: str, user_id: str | None = None) -> DataFrame:
    """Budgets in one category, matched exactly; spaces around the typed parameter are ignored."""
    b = _for_user(budgets, user_id)
    return b.where(F.col("category") == F.lit(category.strip(" "))).select(*CORE_COLUMNS)


def budget_total_by_category(budgets: DataFrame, user_id: str | None = None) -> DataFrame:
    """Sum of budget limits per category, as a number and as '1,234,567.80' text."""
    totals = _for_user(budgets, user_id).groupBy("category").agg(F.sum("amount").cast(TOTAL).alias("total_amount"))
    return totals.withColumn("total_text", amount_text("total_amount"))


def user_categories(budgets: DataFrame) -> DataFrame:
    """Distinct (user, category) pairs among budgets."""
    return budgets.select("user_id", "category").distinct()


def budget_count_by_user(budgets: DataFrame) -> DataFrame:
    """How many budgets each user owns."""
    return budgets.groupBy("user_id").agg(F.count(F.lit(1)).alias("budgets"))


def budgets_ending_soon(budgets: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Budgets with at most ``days`` days left, including those already ended."""
    days_left = F.datediff(F.col("end_date"), F.lit(as_of))
    return budgets.select("budget_id", "user_id", "category", "end_date", days_left.alias("days_left")).where(
        F.col("days_left") <= days
    )


def format_amounts(budgets: DataFrame) -> DataFrame:
    return budgets.select("budget_id", "amount", amount_text("amount").alias("amount_text"))


def format_dates(budgets: DataFrame) -> DataFrame:
    """Both dates as '01-08-2024', '01-AUG-2024' and '2024-08-01'."""
    return budgets.select(
        "budget_id",
        date_dmy("start_date").alias("start_dmy"),
        date_dmon("start_date").alias("start_dmon"),
        date_iso("start_date").alias("start_iso"),
        date_dmy("end_date").alias("end_dmy"),
        date_dmon("end_date").alias("end_dmon"),
        date_iso("end_date").alias("end_iso"),
    )


def budget_filter_views(
    budgets: DataFrame,
    user_id: str,
    as_of: dt.date,
    year: int,
    month: int,
    minimum,
    maximum,
    category: str,
) -> DataFrame:
    """One user's budgets through four independent filters, labelled by view, with display text.

    Each filter starts from all of the user's budgets, so a budget can appear in several views.
    Parameters are checked before anything runs; an empty view is simply no rows.
    """
    _check_year(year, as_of)
    _check_month(month)
    _check_range(minimum, maximum)
    views = {
        "year": filter_by_year(budgets, year, as_of, user_id),
        "month": filter_by_month(budgets, month, user_id),
        "amount": filter_by_amount(budgets, minimum, maximum, user_id),
        "category": filter_by_category(budgets, category, user_id),
    }
    parts = [df.withColumn("view", F.lit(name)) for name, df in views.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "view",
        "budget_id",
        "category",
        "amount",
        amount_text("amount").alias("amount_text"),
        date_dmy("start_date").alias("start_date"),
        date_dmy("end_date").alias("end_date"),
    )


@dataclass
class FilterViewReport:
    """What the view menu shows for one user: the four filtered views and per-category totals."""

    views: DataFrame
    totals: DataFrame


def filter_view_report(
    budgets: DataFrame,
    user_id: str,
    as_of: dt.date,
    year: int,
    month: int,
    minimum,
    maximum,
    category: str,
) -> FilterViewReport:
    """The four filtered views of one user's budgets and that user's total per category."""
    return FilterViewReport(
        budget_filter_views(budgets, user_id, as_of, year, month, minimum, maximum, category),
        budget_total_by_category(budgets, user_id),
    )


def budget_overlaps(budgets: DataFrame) -> DataFrame:
    """Pairs of one user's budgets in one category whose periods share at least one day.

    A pair overlaps exactly when the later-starting budget starts inside the other's period.
    So each budget is listed once per calendar month its period covers, and matched on
    (user, category, month) against the budgets that start in that month. Only budgets that
    start inside another's months are ever compared, never every pair of a user's budgets.
    """
    valid = budgets.where(
        F.col("user_id").isNotNull()
        & F.col("category").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    ).select("budget_id", "user_id", "category", "start_date", "end_date")
    covering = valid.select(
        F.col("budget_id").alias("cover_id"),
        "user_id",
        "category",
        F.col("start_date").alias("cover_start"),
        F.col("end_date").alias("cover_end"),
        F.explode(
            F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    starting = valid.select(
        F.col("budget_id").alias("start_id"),
        "user_id",
        "category",
        F.col("start_date").alias("later_start"),
        F.col("end_date").alias("later_end"),
        F.trunc("start_date", "month").alias("month"),
    )
    pairs = covering.join(starting, ["user_id", "category", "month"]).where(
        (F.col("start_id") != F.col("cover_id"))
        & F.col("later_start").between(F.col("cover_start"), F.col("cover_end"))
        # Budgets starting the same day would be found from both sides; keep one.
        & (
            (F.col("later_start") > F.col("cover_start"))
            | (F.col("start_id") > F.col("cover_id"))
        )
    )
    overlap_days = F.datediff(F.least("cover_end", "later_end"), F.col("later_start")) + 1
    return pairs.select(
        F.least("cover_id", "start_id").alias("budget_id_a"),
        F.greatest("cover_id", "start_id").alias("budget_id_b"),
        "user_id",
        "category",
        overlap_days.cast("int").alias("overlap_days"),
    )


# Reference SQL for the views (the parameters are those of the registered report settings).

LIST_BUDGETS_SQL = "SELECT budget_id, user_id, category, amount, start_date, end_date FROM budgets"

BUDGETS_FOR_USER_SQL = """
SELECT budget_id, user_id, category, amount, start_date, end_date FROM budgets
WHERE user_id = 'CORP-CARD-0042'
"""

BUDGET_BY_ID_SQL = """
SELECT budget_id, user_id, category, amount, start_date, end_date, comments FROM budgets
WHERE budget_id IN (
  SELECT TRY_CAST(trim(budget_id) AS BIGINT) FROM budget_requests
  WHERE request_type = 'edit' AND regexp_full_match(trim(budget_id), '[+-]?[0-9]+'))
"""

FILTER_BY_YEAR_SQL = """
SELECT budget_id, user_id, category, amount, start_date, end_date FROM budgets
WHERE year(start_date) = 2024 OR year(end_date) = 2024
"""

FILTER_BY_MONTH_SQL = """
SELECT budget_id, user_id, category, amount, start_date, end_date FROM budgets
WHERE month(start_date) <= 6 AND 6 <= month(end_date)
"""

FILTER_BY_AMOUNT_SQL = """
SELECT budget_id, user_id, category, amount, start_date, end_date FROM budgets
WHERE amount BETWEEN 100.00 AND 1000.00
"""

FILTER_BY_CATEGORY_SQL = """
SELECT budget_id, user_id, category, amount, start_date, end_date FROM budgets
WHERE category = 'Groceries'
"""

BUDGET_TOTAL_BY_CATEGORY_SQL = """
SELECT category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount,
       format('{:,.2f}', CAST(SUM(amount) AS DECIMAL(38,2))) AS total_text
FROM budgets WHERE user_id = 'CORP-CARD-0042' GROUP BY category
"""

USER_CATEGORIES_SQL = "SELECT DISTINCT user_id, category FROM budgets"

BUDGET_COUNT_BY_USER_SQL = "SELECT user_id, COUNT(*) AS budgets FROM budgets GROUP BY user_id"

BUDGETS_ENDING_SOON_SQL = """
SELECT budget_id, user_id, category, end_date, CAST(end_date - DATE '2024-06-15' AS INTEGER) AS days_left
FROM budgets WHERE end_date - DATE '2024-06-15' <= 7
"""

FORMAT_AMOUNTS_SQL = "SELECT budget_id, amount, format('{:,.2f}', amount) AS amount_text FROM budgets"

FORMAT_DATES_SQL = """
SELECT budget_id,
  strftime(start_date, '%d-%m-%Y') AS start_dmy, upper(strftime(start_date, '%d-%b-%Y')) AS start_dmon,
  strftime(start_date, '%Y-%m-%d') AS start_iso,
  strftime(end_date, '%d-%m-%Y') AS end_dmy, upper(strftime(end_date, '%d-%b-%Y')) AS end_dmon,
  strftime(end_date, '%Y-%m-%d') AS end_iso
FROM budgets
"""

BUDGET_FILTER_VIEWS_SQL = """
WITH u AS (SELECT * FROM budgets WHERE user_id = 'CORP-CARD-0042'),
v AS (
  SELECT 'year' AS view, * FROM u WHERE year(start_date) = 2024 OR year(end_date) = 2024
  UNION ALL SELECT 'month', * FROM u WHERE month(start_date) <= 6 AND 6 <= month(end_date)
  UNION ALL SELECT 'amount', * FROM u WHERE amount BETWEEN 1000.00 AND 50000.00
  UNION ALL SELECT 'category', * FROM u WHERE category = 'Travel'
)
SELECT view, budget_id, category, amount, format('{:,.2f}', amount) AS amount_text,
       strftime(start_date, '%d-%m-%Y') AS start_date, strftime(end_date, '%d-%m-%Y') AS end_date
FROM v
"""

BUDGET_OVERLAPS_SQL = """
WITH v AS (SELECT * FROM budgets WHERE user_id IS NOT NULL AND category IS NOT NULL
           AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT a.budget_id AS budget_id_a, b.budget_id AS budget_id_b, a.user_id, a.category,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.user_id = b.user_id AND a.category = b.category AND a.budget_id < b.budget_id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

NORMALIZE_BUDGETS_SQL = "SELECT * FROM budgets"

