"""Currency conversion from daily exchange-rate documents.

Rates arrive as JSON documents, one per base currency and day: ``{"date": ..., "<base>":
{"<target>": rate, ...}}``. Budgets carry no currency of their own and are taken to be rupees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendguard.errors import InvalidDataError
from spendguard.operators.lookups import rows_with_keys
from spendguard.schemas import BUDGET_COLUMNS

DEFAULT_SOURCE = "inr"
DEFAULT_TARGET = "usd"


def _base_members(body: Column, base: Column) -> Column:
    """The body's member named by the base currency, as a map from target code to JSON value."""
    inner = F.expr("try_variant_get(try_parse_json(body), concat('$.', base_currency))")
    return F.from_json(F.to_json(inner), "map<string,variant>")


def _is_json_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def rate_entries(documents: DataFrame) -> DataFrame:
    """One row per document and target whose value is a JSON number: the rate as a double.

    Values are read as variants, so a number written as text ("0.5") or null is not a rate.
    """
    exploded = documents.select(
        "doc_id",
        "base_currency",
        "published_on",
        "fetched_at",
        F.explode(_base_members(F.col("body"), F.col("base_currency"))).alias("target_currency", "_value"),
    )
    return exploded.where(_is_json_number(F.col("_value"))).select(
        "doc_id",
        F.col("base_currency").alias("source_currency"),
        "target_currency",
        "published_on",
        "fetched_at",
        F.variant_get(F.col("_value"), "$", "double").alias("rate"),
    )


def exchange_rates_from_documents(documents: DataFrame) -> DataFrame:
    """One rate per base, target and day, from the day's latest fetch of the base's document.

    Exact duplicate documents count once. A later fetch of the same base and day replaces
    the earlier one entirely, even where it lacks a target the earlier one had. The latest
    fetch is found with an aggregate (``max_by``), so no window holds a whole key.
    """
    docs = documents.dropDuplicates(["doc_id"])
    latest = docs.groupBy("base_currency", "published_on").agg(
        F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")
    )
    kept = docs.join(latest, ["base_currency", "published_on", "doc_id"], "left_semi")
    return rate_entries(kept).select(
        "source_currency",
        "target_currency",
        F.col("published_on").alias("rate_date"),
        "rate",
        "doc_id",
    )


def latest_rate(documents: DataFrame, source: str = DEFAULT_SOURCE, target: str = DEFAULT_TARGET) -> Column:
    """The newest published rate from ``source`` to ``target`` as a scalar Column.

    Among the documents of the source currency that give a number for the target, the one with
    the latest publication day, then the latest fetch. The lookup runs once as a scalar
    subquery; the job fails when no such rate exists.
    """
    source, target = source.lower(), target.lower()
    entries = rate_entries(documents.where(F.col("base_currency") == source)).where(
        F.col("target_currency") == target
    )
    best = entries.agg(F.max_by("rate", F.struct("published_on", "fetched_at", "doc_id")).alias("rate"))
    rate = best.scalar()
    return F.coalesce(rate, F.raise_error(F.lit(f"no exchange rate from {source} to {target}")))


def convert_currency(
    budgets: DataFrame,
    documents: DataFrame,
    source: str = DEFAULT_SOURCE,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Every budget with ``converted_amount`` = amount x the latest rate, an unrounded double.

    Fails when there is no such rate, also if no budget needs converting.
    """
    require_rate(documents, source, target)
    rate = latest_rate(documents, source, target)
    converted = F.when(F.col("amount").isNotNull(), F.col("amount").cast("double") * rate)
    return budgets.select(
        *BUDGET_COLUMNS,
        F.lit(target.lower()).alias("target_currency"),
        converted.alias("converted_amount"),
    )


def converted_budget_view(
    budgets: DataFrame,
    documents: DataFrame,
    ids: DataFrame,
    source: str = DEFAULT_SOURCE,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Converted budgets whose ids appear in ``ids``, without the three optional columns."""
    wanted = rows_with_keys(budgets, ids, ["budget_id"])
    return convert_currency(wanted, documents, source, target).drop("comments", "alert_threshold", "alert_preference")


def require_rate(documents: DataFrame, source: str = DEFAULT_SOURCE, target: str = DEFAULT_TARGET) -> None:
    """Fails early, before a large job starts, when no rate from ``source`` to ``target`` exists."""
    entries = rate_entries(documents.where(F.col("base_currency") == source.lower())).where(
        F.col("target_currency") == target.lower()
    )
    if entries.isEmpty():
        raise InvalidDataError(f"no exchange rate from {source} to {target}")


# Reference SQL for the currency operators.

_RATE_ENTRIES = """
SELECT doc_id, base_currency AS source_currency, published_on, fetched_at, t.key AS target_currency,
       CAST(t.value AS DOUBLE) AS rate
FROM (SELECT DISTINCT * FROM rate_documents) d,
     json_each(json_extract(d.body, '$.' || d.base_currency)) t
WHERE t.type IN ('DOUBLE', 'UBIGINT', 'BIGINT')
"""

EXCHANGE_RATES_FROM_DOCUMENTS_SQL = f"""
WITH r AS ({_RATE_ENTRIES}),
d AS (SELECT DISTINCT * FROM rate_documents),
k AS (SELECT base_currency, published_on, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id
      FROM d GROUP BY base_currency, published_on)
SELECT r.source_currency, r.target_currency, r.published_on AS rate_date, r.rate, r.doc_id
FROM r JOIN k ON k.doc_id = r.doc_id
"""

_LATEST_INR_USD = f"""
(SELECT arg_max(rate, (published_on, fetched_at, doc_id)) FROM ({_RATE_ENTRIES}) r
 WHERE source_currency = 'inr' AND target_currency = 'usd')
"""

CONVERT_CURRENCY_SQL = f"""
SELECT *, 'usd' AS target_currency, CAST(amount AS DOUBLE) * {_LATEST_INR_USD} AS converted_amount
FROM budgets
"""

CONVERTED_BUDGET_VIEW_SQL = f"""
SELECT budget_id, user_id, category, amount, start_date, end_date, 'usd' AS target_currency,
       CAST(amount AS DOUBLE) * {_LATEST_INR_USD} AS converted_amount
FROM budgets
WHERE budget_id IN (
  SELECT TRY_CAST(trim(budget_id) AS BIGINT) FROM budget_requests
  WHERE request_type = 'edit' AND regexp_full_match(trim(budget_id), '[+-]?[0-9]+'))
"""
