"""Jobs over budgets, uploads and requests: views, cleaning, validation, changes, currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendguard.operators import cleaning, currency, mutations, validation, views
from spendguard.operators.validation import of_type
from spendguard.plans import settings
from spendguard.sources import tables
from spendguard.sources.snapshots import write_snapshot


def _budgets(spark, data_dir):
    return tables.budgets(spark, data_dir)


def _requests(spark, data_dir, kind):
    return of_type(tables.budget_requests(spark, data_dir), kind)


# Views


def list_budgets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.list_budgets(_budgets(spark, data_dir))


def budgets_for_user_job(spark: SparkSession, data_dir: str, user_id: str = settings.CORPORATE_USER) -> DataFrame:
    return views.budgets_for_user(_budgets(spark, data_dir), user_id)


def budget_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = views.requested_ids(tables.budget_requests(spark, data_dir), "edit")
    return views.budget_by_id(_budgets(spark, data_dir), ids)


def filter_by_year_job(
    spark: SparkSession, data_dir: str, year: int = settings.VIEW_YEAR, as_of=settings.VIEW_AS_OF
) -> DataFrame:
    return views.filter_by_year(_budgets(spark, data_dir), year, as_of)


def filter_by_month_job(spark: SparkSession, data_dir: str, month: int = settings.VIEW_MONTH) -> DataFrame:
    return views.filter_by_month(_budgets(spark, data_dir), month)


def filter_by_amount_job(
    spark: SparkSession,
    data_dir: str,
    minimum=settings.LISTING_MIN_AMOUNT,
    maximum=settings.LISTING_MAX_AMOUNT,
) -> DataFrame:
    return views.filter_by_amount(_budgets(spark, data_dir), minimum, maximum)


def filter_by_category_job(spark: SparkSession, data_dir: str, category: str = settings.LISTING_CATEGORY) -> DataFrame:
    return views.filter_by_category(_budgets(spark, data_dir), category)


def budget_total_by_category_job(
    spark: SparkSession, data_dir: str, user_id: str = settings.CORPORATE_USER
) -> DataFrame:
    return views.budget_total_by_category(_budgets(spark, data_dir), user_id)


def user_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.user_categories(_budgets(spark, data_dir))


def budget_count_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.budget_count_by_user(_budgets(spark, data_dir))


def budgets_ending_soon_job(
    spark: SparkSession, data_dir: str, as_of=settings.ENDING_SOON_AS_OF, days: int = settings.ENDING_SOON_DAYS
) -> DataFrame:
    return views.budgets_ending_soon(_budgets(spark, data_dir), as_of, days)


def format_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.format_amounts(_budgets(spark, data_dir))


def format_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.format_dates(_budgets(spark, data_dir))


def budget_filter_views_job(
    spark: SparkSession, data_dir: str, user_id: str = settings.CORPORATE_USER, totals_to: str | None = None
) -> DataFrame:
    """The user's budgets in the four filtered views. The user's total per category is written next to them."""
    report = views.filter_view_report(
        _budgets(spark, data_dir),
        user_id,
        settings.VIEW_AS_OF,
        settings.VIEW_YEAR,
        settings.VIEW_MONTH,
        settings.REVIEW_MIN_AMOUNT,
        settings.REVIEW_MAX_AMOUNT,
        settings.REVIEW_CATEGORY,
    )
    write_snapshot(report.totals, totals_to, name="category-totals")
    return report.views


def budget_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.budget_overlaps(_budgets(spark, data_dir))


# Cleaning of uploaded rows


def _uploads(spark, data_dir):
    return tables.budget_import(spark, data_dir)


def clean_required_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_required_fields(_uploads(spark, data_dir))


def clean_positive_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_positive_amount(_uploads(spark, data_dir))


def clean_parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_parse_dates(_uploads(spark, data_dir))


def clean_period_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_period_order(_uploads(spark, data_dir))


def clean_fill_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_fill_defaults(_uploads(spark, data_dir))


def import_reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.import_reject_report(_uploads(spark, data_dir), _budgets(spark, data_dir))


# Validation


def validate_creates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_creates(_requests(spark, data_dir, "create"), _budgets(spark, data_dir)).drop("message")


def validate_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_edits(_requests(spark, data_dir, "edit"), _budgets(spark, data_dir)).drop("message")


def budget_id_exists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.budget_id_exists(_requests(spark, data_dir, "create"), _budgets(spark, data_dir))


def user_exists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.user_exists(_requests(spark, data_dir, "edit"), _budgets(spark, data_dir))


def budget_ownership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.budget_ownership(_requests(spark, data_dir, "edit"), _budgets(spark, data_dir))


def audit_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.audit_constraints(_budgets(spark, data_dir), tables.expenses(spark, data_dir))


# Changes driven by requests


def _changed(spark: SparkSession, data_dir: str, change, kind: str, outcomes_to: str | None) -> DataFrame:
    """Applies the requests of one kind. Writes one outcome per request and returns the new table."""
    result = change(_requests(spark, data_dir, kind), _budgets(spark, data_dir))
    write_snapshot(result.outcomes, outcomes_to, name=f"{kind}-outcomes")
    return result.budgets


def insert_budgets_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.insert_budgets, "create", outcomes_to)


def update_budgets_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.update_budgets, "edit", outcomes_to)


def patch_budgets_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.patch_budgets, "patch", outcomes_to)


def overwrite_budgets_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.overwrite_budgets, "overwrite", outcomes_to)


def delete_by_id_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.delete_by_id, "delete_id", outcomes_to)


def delete_by_user_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.delete_by_user, "delete_user", outcomes_to)


def delete_by_user_category_job(spark: SparkSession, data_dir: str, outcomes_to: str | None = None) -> DataFrame:
    return _changed(spark, data_dir, mutations.delete_by_user_category, "delete_user_category", outcomes_to)


def assign_budget_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutations.assign_budget_ids(_requests(spark, data_dir, "create"), _budgets(spark, data_dir))


# Currency


def convert_currency_job(
    spark: SparkSession, data_dir: str, source=settings.SOURCE_CURRENCY, target=settings.TARGET_CURRENCY
) -> DataFrame:
    return currency.convert_currency(_budgets(spark, data_dir), tables.rate_documents(spark, data_dir), source, target)


def converted_budget_view_job(
    spark: SparkSession, data_dir: str, source=settings.SOURCE_CURRENCY, target=settings.TARGET_CURRENCY
) -> DataFrame:
    ids = views.requested_ids(tables.budget_requests(spark, data_dir), "edit")
    docs = tables.rate_documents(spark, data_dir)
    return currency.converted_budget_view(_budgets(spark, data_dir), docs, ids, source, target)
