"""Reading the service's Parquet tables with their fixed schemas.

A table is read with an explicit schema, so columns bind by name, nothing is inferred, and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendguard.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service tables (budgets, expenses, budget_import, budget_requests, rate_documents)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budgets")


def expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expenses")


def budget_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budget_import")


def budget_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budget_requests")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_documents")
