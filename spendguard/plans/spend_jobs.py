"""Jobs over budgets and expenses: spend, alerts and the dashboard datasets.

Each job takes a session and the folder holding the service's tables, and returns a lazy
DataFrame; the caller chooses the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendguard.operators import alert_history, alerts, forecast, reports, spelling, spend, statements
from spendguard.plans import settings
from spendguard.sources import tables


def _both(spark: SparkSession, data_dir: str):
    return tables.budgets(spark, data_dir), tables.expenses(spark, data_dir)


def budget_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.budget_alerts(*_both(spark, data_dir))


def budget_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.budget_status(*_both(spark, data_dir))


def alert_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_outbox(*_both(spark, data_dir))


def alert_status_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_status_changes(*_both(spark, data_dir))


def late_expense_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.late_expense_impact(*_both(spark, data_dir))


def budget_burn_rate_job(spark: SparkSession, data_dir: str, as_of=settings.ENDING_SOON_AS_OF) -> DataFrame:
    return alerts.budget_burn_rate(*_both(spark, data_dir), as_of)


def category_code_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.category_code_conflicts(tables.expenses(spark, data_dir))


def user_alert_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.user_alert_summary(*_both(spark, data_dir))


def budget_period_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b, e = _both(spark, data_dir)
    return spend.budget_period_spend(b, e).select(
        "budget_id", "user_id", "category", "amount", "start_date", "end_date", "spent"
    )


def budget_lifetime_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.budget_lifetime_spend(*_both(spark, data_dir))


def spend_by_user_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.spend_by_user_category(tables.expenses(spark, data_dir))


def expenses_in_period_job(
    spark: SparkSession,
    data_dir: str,
    user_id: str = settings.CORPORATE_USER,
    category: str = settings.REVIEW_CATEGORY,
    start=settings.REVIEW_START,
    end=settings.REVIEW_END,
) -> DataFrame:
    return spend.expenses_in_period(tables.expenses(spark, data_dir), user_id, category, start, end)


def total_expenses_job(
    spark: SparkSession,
    data_dir: str,
    user_id: str = settings.CORPORATE_USER,
    category: str = settings.REVIEW_CATEGORY,
    start=settings.REVIEW_START,
    end=settings.REVIEW_END,
) -> DataFrame:
    return spend.total_expenses(tables.expenses(spark, data_dir), user_id, category, start, end)


def monthly_spend_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.monthly_spend_by_category(tables.expenses(spark, data_dir))


def unbudgeted_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b, e = _both(spark, data_dir)
    return spend.unbudgeted_spend(e, b)


def duplicate_expense_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.duplicate_expense_report(tables.expenses(spark, data_dir))


def spend_share_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_share_by_category(*_both(spark, data_dir))


def budget_vs_spent_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.budget_vs_spent_by_category(*_both(spark, data_dir))


def spending_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spending_trend(*_both(spark, data_dir))


def audit_null_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_null_dates(tables.budgets(spark, data_dir))


def budget_threshold_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    units = spark.read.parquet(tables.table_path(data_dir, "threshold_units"))
    return alerts.budget_threshold_alerts(*_both(spark, data_dir), units)


def spend_by_category_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.spend_by_category_id(tables.expenses(spark, data_dir))


def alert_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_history.alert_history(*_both(spark, data_dir))


def category_spelling_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.category_spelling_impact(*_both(spark, data_dir))


def monthly_statements_in_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.monthly_statements_in_currency(tables.expenses(spark, data_dir), tables.rate_documents(spark, data_dir))


def spend_forecast_job(spark: SparkSession, data_dir: str, cutoff=settings.FORECAST_FROM) -> DataFrame:
    return forecast.spend_forecast(tables.expenses(spark, data_dir), cutoff)
