"""Jobs that persist what they compute: snapshots, exports, the rates table and imports.

Each writes to a new directory under the shared folder (never over what it reads) and returns
the written data read back, so later steps start from the stored table rather than from the
lineage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.operators import alerts, cleaning, currency, reports
from spendguard.plans.requests import request_batch_apply
from spendguard.schemas import BUDGETS, DASHBOARD, TOTAL
from spendguard.sources import tables
from spendguard.sources.csv import read_budget_csv, write_budget_csv
from spendguard.sources.snapshots import new_location, read_snapshot, write_snapshot


def scheduled_alert_refresh_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The recurring alert job: every budget's comments become its current alert message.

    The result is a new budgets snapshot; rerunning on the same inputs writes the same table.
    """
    refreshed = alerts.apply_alert_comments(tables.budgets(spark, data_dir), tables.expenses(spark, data_dir))
    path = write_snapshot(refreshed, target, name="budgets-alerted")
    return read_snapshot(spark, path, BUDGETS)


def snapshot_write_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Persists the budgets table as a new snapshot directory and reads it back."""
    path = write_snapshot(tables.budgets(spark, data_dir), target, name="budgets-snapshot")
    return read_snapshot(spark, path, BUDGETS)


def csv_export_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Exports budgets as headered CSV with day-first dates, then reads the files back as text."""
    path = write_budget_csv(tables.budgets(spark, data_dir), target)
    return read_budget_csv(spark, path).drop("source_file", "line_no")


def exchange_rates_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Builds the rates table from the day's latest rate documents and stores it for conversions."""
    rates = currency.exchange_rates_from_documents(tables.rate_documents(spark, data_dir))
    path = write_snapshot(rates, target, name="exchange-rates")
    return spark.read.parquet(path)


def _stored_import(spark: SparkSession, result: cleaning.ImportResult, target: str | None) -> DataFrame:
    target = target or new_location(spark, "budgets-imported")
    write_snapshot(result.rejects, f"{target}-rejects")
    return read_snapshot(spark, write_snapshot(result.budgets, target), BUDGETS)


def csv_import_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Loads rows already read from uploads: rejects go to a quarantine directory, the new table to a snapshot."""
    return _stored_import(spark, cleaning.import_budgets(tables.budget_import(spark, data_dir), tables.budgets(spark, data_dir)), target)


def import_budget_files(spark: SparkSession, upload_dir: str, budgets: DataFrame) -> cleaning.ImportResult:
    """The import over uploaded CSV files rather than rows already read."""
    return cleaning.import_budgets(read_budget_csv(spark, upload_dir), budgets)


def load_budget_files(spark: SparkSession, upload_dir: str, budgets: DataFrame, target: str | None = None) -> DataFrame:
    """Imports uploaded CSV files, whatever the column order of each, and stores rejects and the new table."""
    return _stored_import(spark, import_budget_files(spark, upload_dir, budgets), target)


def publish_dashboard(spark: SparkSession, data_dir: str, target: str | None = None) -> dict[str, str]:
    """Writes the spending dashboard's datasets, each to its own directory under ``target``.

    Per-budget lifetime spend, the only step that reads expenses, is computed once and stored
    with its nulls filled; the status list, the three chart tables and the list of budgets
    missing a date are derived from the stored table. Returns the directories.
    """
    budgets, expenses = tables.budgets(spark, data_dir), tables.expenses(spark, data_dir)
    target = target or new_location(spark, "dashboard")
    spend = alerts.budget_status(budgets, expenses).select(
        "budget_id",
        "user_id",
        F.coalesce("category", F.lit("")).alias("category"),
        "end_date",
        "comments",
        F.coalesce("start_date", F.lit("1970-01-01").cast("date")).alias("start_date"),
        F.coalesce("budget_amount", F.lit(0)).cast(TOTAL).alias("budget_amount"),
        F.coalesce("spent", F.lit(0)).cast(TOTAL).alias("spent"),
        "status",
        (F.col("start_date").isNull() | F.col("end_date").isNull()).alias("lacks_date"),
    )
    spend = spark.read.parquet(write_snapshot(spend, f"{target}/budget_spend"))
    datasets = {
        "status": spend.select("budget_id", "category", "start_date", F.col("budget_amount").alias("budgeted"), "spent", "status"),
        "share": reports.spend_share_from(spend),
        "budget_vs_spent": reports.budget_vs_spent_from(spend),
        "trend": reports.spending_trend_from(spend),
        "missing_dates": spend.where("lacks_date").select("budget_id", "category"),
    }
    return {name: write_snapshot(df, f"{target}/{name}") for name, df in datasets.items()}


def publish_dashboard_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publishes the dashboard and returns what it shows: all datasets in one table.

    ``item`` is the budget's id, or the category in datasets that have one row per category.
    """
    shown = None
    for name, path in publish_dashboard(spark, data_dir, target).items():
        data = spark.read.parquet(path)
        item = F.col("budget_id").cast("string") if "budget_id" in data.columns else F.col("category")
        given = {f.name: F.col(f.name) for f in DASHBOARD.fields if f.name in data.columns}
        if "budget_id" not in data.columns:
            del given["category"]
        given |= {"dataset": F.lit(name), "item": item}
        rows = data.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DASHBOARD.fields])
        shown = rows if shown is None else shown.unionByName(rows)
    return shown


def status_report_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The status report, from the per-budget spend that publishing the dashboard stores.

    The chart datasets and the list of budgets missing a date are written with it.
    """
    target = target or new_location(spark, "dashboard")
    publish_dashboard(spark, data_dir, target)
    return reports.status_report_from(spark.read.parquet(f"{target}/budget_spend"))


def nightly_budget_run_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The night job: import the uploads, apply the change requests, refresh every alert message.

    Each step works on the table that the step before it stored. Next to the final table under
    ``target`` lie both earlier ones, the rejected uploads with their reasons, and one outcome
    per request.
    """
    target = target or new_location(spark, "budgets-nightly")
    imported = cleaning.import_budgets(tables.budget_import(spark, data_dir), tables.budgets(spark, data_dir))
    write_snapshot(imported.rejects, f"{target}/upload_rejects")
    budgets = read_snapshot(spark, write_snapshot(imported.budgets, f"{target}/imported"), BUDGETS)

    changed = request_batch_apply(tables.budget_requests(spark, data_dir), budgets)
    write_snapshot(changed.outcomes, f"{target}/request_outcomes")
    budgets = read_snapshot(spark, write_snapshot(changed.budgets, f"{target}/changed"), BUDGETS)

    refreshed = alerts.apply_alert_comments(budgets, tables.expenses(spark, data_dir))
    return read_snapshot(spark, write_snapshot(refreshed, f"{target}/budgets"), BUDGETS)


PUBLISH_DASHBOARD_SQL = """
WITH t AS (SELECT user_id, category_name, SUM(amount) AS spent
           FROM (SELECT DISTINCT ids, user_id, category_name, amount FROM expenses) GROUP BY ALL),
p AS (
  SELECT CAST(b.budget_id AS VARCHAR) AS id, COALESCE(b.category, '') AS category,
         COALESCE(b.start_date, DATE '1970-01-01') AS start_date, CAST(COALESCE(b.amount, 0) AS DECIMAL(38,2)) AS budgeted,
         CAST(COALESCE(t.spent, 0) AS DECIMAL(38,2)) AS spent, b.start_date IS NULL OR b.end_date IS NULL AS lacks_date,
         CASE WHEN t.spent IS NULL OR b.amount IS NULL THEN 'Under Control' WHEN t.spent >= b.amount THEN 'Exceeded'
              WHEN 10 * t.spent >= 9 * b.amount THEN 'Approaching' ELSE 'Under Control' END AS status
  FROM budgets b LEFT JOIN t ON t.user_id = b.user_id AND t.category_name = b.category
),
c AS (SELECT category, CAST(SUM(budgeted) AS DECIMAL(38,2)) AS budgeted, CAST(SUM(spent) AS DECIMAL(38,2)) AS spent FROM p GROUP BY category)
SELECT 'status' AS dataset, id AS item, category, start_date, budgeted, spent, CAST(NULL AS DOUBLE) AS share, status FROM p
UNION ALL SELECT 'trend', id, category, start_date, NULL, spent, NULL, NULL FROM p
UNION ALL SELECT 'missing_dates', id, category, NULL, NULL, NULL, NULL, NULL FROM p WHERE lacks_date
UNION ALL SELECT 'share', category, NULL, NULL, NULL, spent,
       CAST(spent AS DOUBLE) / NULLIF(CAST((SELECT SUM(spent) FROM p) AS DOUBLE), 0), NULL FROM c
UNION ALL SELECT 'budget_vs_spent', category, NULL, NULL, budgeted, spent, NULL, NULL FROM c
"""

# What the exported files hold when read back as text: plain integers, two-place amounts,
# day-first dates, text as stored, and empty or null values as null.
CSV_EXPORT_SQL = """
SELECT CAST(budget_id AS VARCHAR) AS budget_id, NULLIF(user_id, '') AS user_id,
       NULLIF(category, '') AS category, CAST(amount AS VARCHAR) AS amount,
       strftime(start_date, '%d-%m-%Y') AS start_date, strftime(end_date, '%d-%m-%Y') AS end_date,
       NULLIF(comments, '') AS comments, CAST(alert_threshold AS VARCHAR) AS alert_threshold,
       NULLIF(alert_preference, '') AS alert_preference
FROM budgets
"""

# What a snapshot of the budgets table reads back as: the table as stored.
BUDGETS_AS_STORED_SQL = "SELECT * FROM budgets"
