"""Monthly statements in a second currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendguard.operators.currency import DEFAULT_SOURCE, DEFAULT_TARGET, rate_entries
from spendguard.operators.spend import distinct_expenses
from spendguard.schemas import TOTAL


def published_rates(documents: DataFrame, source: str, target: str) -> DataFrame:
    """The rate of each day on which one was published (published_on, rate), by its latest fetch."""
    entries = rate_entries(documents.where(F.col("base_currency") == source)).where(F.col("target_currency") == target)
    return entries.groupBy("published_on").agg(F.max_by("rate", F.struct("fetched_at", "doc_id")).alias("rate"))


def monthly_statements_in_currency(
    expenses: DataFrame, documents: DataFrame, source: str = DEFAULT_SOURCE, target: str = DEFAULT_TARGET, unique: bool = False
) -> DataFrame:
    """Each user's spend per month, also converted at the rate of each expense's own day.

    A day without a published rate takes the last earlier one. Expenses before the first
    published rate are counted in ``unconverted``; a month of only such ones converts to null.
    """
    e = distinct_expenses(expenses, ["user_id", "amount", "expense_date"], unique=unique)
    daily = e.groupBy("user_id", F.to_date("expense_date").alias("day")).agg(F.sum("amount").alias("spent"), F.count(F.lit(1)).alias("n"))

    # The rates become a calendar with one row per day, so expenses find theirs by equality.
    # Days after the last published one look that one up.
    rates = published_rates(documents, source, target)
    following = F.lead("published_on").over(Window.orderBy("published_on"))  # one row per published day
    until = F.coalesce(F.date_sub(following, 1), F.col("published_on"))
    calendar = rates.withColumn("until", until).select(
        F.explode(F.sequence("published_on", "until")).alias("rate_day"), "rate"
    )
    last = rates.agg(F.max("published_on")).scalar()
    priced = daily.withColumn("rate_day", F.least("day", last)).join(calendar, "rate_day", "left")
    return priced.groupBy("user_id", F.trunc("day", "month").alias("spend_month")).agg(
        F.sum("spent").cast(TOTAL).alias("spent"),
        F.lit(target).alias("target_currency"),
        F.sum(F.col("spent").cast("double") * F.col("rate")).alias("converted"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unconverted"),
    )


MONTHLY_STATEMENTS_IN_CURRENCY_SQL = """
WITH r AS (
  SELECT published_on, arg_max(CAST(body -> 'inr' ->> 'usd' AS DOUBLE), (fetched_at, doc_id)) AS rate
  FROM rate_documents
  WHERE base_currency = 'inr' AND json_type(body, '$.inr.usd') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
  GROUP BY published_on
),
e AS (SELECT DISTINCT ids, user_id, amount, CAST(expense_date AS DATE) AS day FROM expenses)
SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS spend_month, CAST(SUM(amount) AS DECIMAL(38,2)) AS spent,
       'usd' AS target_currency, SUM(CAST(amount AS DOUBLE) * rate) AS converted, COUNT(*) FILTER (WHERE rate IS NULL) AS unconverted
FROM e ASOF LEFT JOIN r ON e.day >= r.published_on
GROUP BY ALL
"""
