"""Cleaning uploaded budget rows and loading the good ones.

Uploaded rows arrive as text. Each cleaning step is a projection or filter on that text; the
import combines them, gives every row that does not load one reason (the first rule it
breaks), and appends the rest to the budgets table. Nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendguard.errors import MissingRequiredColumnsError
from spendguard.functions.parsing import (
    blank_to_null,
    is_blank,
    parse_amount,
    parse_budget_id,
    parse_day_first_date,
    parse_threshold,
)
from spendguard.operators.lookups import rows_with_keys
from spendguard.schemas import BUDGET_COLUMNS, MONEY, REQUIRED_COLUMNS
from spendguard.sources.snapshots import shared_dir

# Defaults the import gives to optional columns that are missing or blank.
IMPORT_DEFAULT_COMMENT = "NA"
IMPORT_DEFAULT_PREFERENCE = "NA"
DEFAULT_THRESHOLD = 1

# Why an uploaded row is not loaded, in the order the rules are checked.
IMPORT_REASONS = [
    "MISSING_REQUIRED",
    "ID_NOT_INTEGER",
    "AMOUNT_INVALID",
    "DATE_INVALID",
    "PERIOD_ORDER",
    "ID_EXISTS",
    "ID_REPEATED",
]


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingRequiredColumnsError(missing)


def clean_required_fields(rows: DataFrame) -> DataFrame:
    """Rows with a value in each of the six required columns; '' counts as missing.

    Raises ``MissingRequiredColumnsError`` naming absent columns before any row is read.
    """
    require_columns(rows)
    present = None
    for c in REQUIRED_COLUMNS:
        ok = ~is_blank(c)
        present = ok if present is None else present & ok
    return rows.where(present)


def clean_positive_amount(rows: DataFrame) -> DataFrame:
    """Rows whose amount, read as a two-place decimal rounded half up, is above zero."""
    value = parse_amount("amount")
    return rows.select("source_file", "line_no", "amount", value.alias("amount_value")).where(
        F.col("amount_value") > 0
    )


def clean_parse_dates(rows: DataFrame) -> DataFrame:
    """Both day-first dates parsed; text that is not a real d-M-yyyy date becomes null."""
    return rows.select(
        "source_file",
        "line_no",
        parse_day_first_date("start_date").alias("start_date"),
        parse_day_first_date("end_date").alias("end_date"),
    )


def clean_period_order(rows: DataFrame) -> DataFrame:
    """Rows whose parsed end date is strictly after the parsed start date."""
    return clean_parse_dates(rows).where(F.col("end_date") > F.col("start_date"))


def with_optional_columns(rows: DataFrame) -> DataFrame:
    """Adds any absent optional budget column as nulls, so later steps never fail on it."""
    for c in ("comments", "alert_threshold", "alert_preference"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    return rows


def clean_fill_defaults(rows: DataFrame) -> DataFrame:
    """The three optional columns with import defaults: 'NA', 1 and 'NA'."""
    rows = with_optional_columns(rows)
    return rows.select(
        "source_file",
        "line_no",
        F.coalesce(blank_to_null("comments"), F.lit(IMPORT_DEFAULT_COMMENT)).alias("comments"),
        parse_threshold("alert_threshold", DEFAULT_THRESHOLD).alias("alert_threshold"),
        F.coalesce(blank_to_null("alert_preference"), F.lit(IMPORT_DEFAULT_PREFERENCE)).alias("alert_preference"),
    )


def classify_import_rows(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Every distinct uploaded row with its parsed values and ``reason`` (null when it loads).

    Rows identical in every column count once. A row whose id is already a budget is
    ``ID_EXISTS``; rows passing every other rule but sharing an id are all ``ID_REPEATED``,
    because uploaded rows carry no order that could pick one of them.
    """
    require_columns(rows)
    rows = with_optional_columns(rows).distinct()
    parsed = rows.select(
        "*",
        parse_budget_id("budget_id").alias("_id"),
        parse_amount("amount").alias("_amount"),
        parse_day_first_date("start_date").alias("_start"),
        parse_day_first_date("end_date").alias("_end"),
    )
    missing = None
    for c in REQUIRED_COLUMNS:
        m = is_blank(c)
        missing = m if missing is None else missing | m
    existing = rows_with_keys(budgets.select(F.col("budget_id").alias("_id")), parsed, ["_id"]).withColumn(
        "_exists", F.lit(True)
    )
    checked = parsed.join(existing, "_id", "left").withColumn(
        "reason",
        F.when(missing, "MISSING_REQUIRED")
        .when(F.col("_id").isNull(), "ID_NOT_INTEGER")
        .when(F.col("_amount").isNull() | (F.col("_amount") <= 0), "AMOUNT_INVALID")
        .when(F.col("_start").isNull() | F.col("_end").isNull(), "DATE_INVALID")
        .when(F.col("_end") <= F.col("_start"), "PERIOD_ORDER")
        .when(F.col("_exists"), "ID_EXISTS"),
    )
    repeated = (
        checked.where(F.col("reason").isNull())
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("_id", F.lit(True).alias("_repeated"))
    )
    return (
        checked.join(repeated, "_id", "left")
        .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_repeated"), "ID_REPEATED").otherwise(F.col("reason")))
        .drop("_exists", "_repeated")
    )


def import_reject_report(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The import's quarantine: each distinct row that does not load, with its first reason."""
    return (
        classify_import_rows(rows, budgets)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "budget_id", "reason")
    )


def _accepted_budgets(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        F.col("_id").alias("budget_id"),
        "user_id",
        "category",
        F.col("_amount").cast(MONEY).alias("amount"),
        F.col("_start").alias("start_date"),
        F.col("_end").alias("end_date"),
        F.coalesce(blank_to_null("comments"), F.lit(IMPORT_DEFAULT_COMMENT)).alias("comments"),
        parse_threshold("alert_threshold", DEFAULT_THRESHOLD).alias("alert_threshold"),
        F.coalesce(blank_to_null("alert_preference"), F.lit(IMPORT_DEFAULT_PREFERENCE)).alias("alert_preference"),
    )


@dataclass
class ImportResult:
    """The budgets table after the import, and the rows it did not load."""

    budgets: DataFrame
    rejects: DataFrame


def import_budgets(rows: DataFrame, budgets: DataFrame) -> ImportResult:
    """Bulk-load uploaded rows: the old budgets unchanged plus every row that loads.

    Rows are checked once and their verdicts stored, as both results start from them.
    """
    shared_dir(rows.sparkSession)
    classified = classify_import_rows(rows, budgets).checkpoint()
    accepted = _accepted_budgets(classified)
    new_table = budgets.select(*BUDGET_COLUMNS).unionByName(accepted)
    rejects = classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "budget_id", "reason")
    return ImportResult(new_table, rejects)


# Reference SQL for the cleaning steps and the import (tables registered under their own names).

_PARSE = {
    "id": "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END",
    "amount": (
        "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"
    ),
    "date": (
        "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND right({c}, 4) <> '0000' "
        "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"
    ),
}


def _sql_parse(kind: str, column: str) -> str:
    return _PARSE[kind].format(c=column)


_BLANK = "({c} IS NULL OR {c} = '')"
_ANY_REQUIRED_BLANK = " OR ".join(_BLANK.format(c=c) for c in REQUIRED_COLUMNS)

CLEAN_REQUIRED_FIELDS_SQL = f"SELECT * FROM budget_import WHERE NOT ({_ANY_REQUIRED_BLANK})"

CLEAN_POSITIVE_AMOUNT_SQL = f"""
SELECT source_file, line_no, amount, {_sql_parse('amount', 'amount')} AS amount_value
FROM budget_import WHERE {_sql_parse('amount', 'amount')} > 0
"""

CLEAN_PARSE_DATES_SQL = f"""
SELECT source_file, line_no, {_sql_parse('date', 'start_date')} AS start_date,
       {_sql_parse('date', 'end_date')} AS end_date
FROM budget_import
"""

CLEAN_PERIOD_ORDER_SQL = f"SELECT * FROM ({CLEAN_PARSE_DATES_SQL}) p WHERE end_date > start_date"

CLEAN_FILL_DEFAULTS_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN comments IS NULL OR comments = '' THEN 'NA' ELSE comments END AS comments,
       COALESCE({_sql_parse('id', 'alert_threshold').replace('BIGINT', 'INTEGER')}, 1) AS alert_threshold,
       CASE WHEN alert_preference IS NULL OR alert_preference = '' THEN 'NA' ELSE alert_preference END
         AS alert_preference
FROM budget_import
"""

_IMPORT_CLASSIFIED_CTE = f"""
r AS (SELECT DISTINCT * FROM budget_import),
p AS (
  SELECT r.*, {_sql_parse('id', 'budget_id')} AS _id, {_sql_parse('amount', 'amount')} AS _amount,
         {_sql_parse('date', 'start_date')} AS _start, {_sql_parse('date', 'end_date')} AS _end
  FROM r
),
c AS (
  SELECT p.*, CASE
    WHEN {_ANY_REQUIRED_BLANK} THEN 'MISSING_REQUIRED'
    WHEN _id IS NULL THEN 'ID_NOT_INTEGER'
    WHEN _amount IS NULL OR _amount <= 0 THEN 'AMOUNT_INVALID'
    WHEN _start IS NULL OR _end IS NULL THEN 'DATE_INVALID'
    WHEN _end <= _start THEN 'PERIOD_ORDER'
    WHEN _id IN (SELECT budget_id FROM budgets) THEN 'ID_EXISTS'
  END AS reason0
  FROM p
),
k AS (
  SELECT c.*, CASE WHEN reason0 IS NULL
                    AND COUNT(*) FILTER (WHERE reason0 IS NULL) OVER (PARTITION BY _id) > 1
                   THEN 'ID_REPEATED' ELSE reason0 END AS reason
  FROM c
)
"""

IMPORT_REJECT_REPORT_SQL = (
    "WITH " + _IMPORT_CLASSIFIED_CTE + "SELECT source_file, line_no, budget_id, reason FROM k WHERE reason IS NOT NULL"
)

CSV_IMPORT_SQL = (
    "WITH "
    + _IMPORT_CLASSIFIED_CTE
    + f"""
SELECT * FROM budgets
UNION ALL
SELECT _id AS budget_id, user_id, category, _amount AS amount, _start AS start_date, _end AS end_date,
       CASE WHEN comments IS NULL OR comments = '' THEN 'NA' ELSE comments END,
       COALESCE({_sql_parse('id', 'alert_threshold').replace('BIGINT', 'INTEGER')}, 1),
       CASE WHEN alert_preference IS NULL OR alert_preference = '' THEN 'NA' ELSE alert_preference END
FROM k WHERE reason IS NULL
"""
)
