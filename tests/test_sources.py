"""CSV files, snapshots and the JDBC source and sink."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from spendguard.errors import InvalidDataError
from spendguard.schemas import BUDGET_COLUMNS
from spendguard.sources.snapshots import write_snapshot
from tests.conftest import data_dir
from tests.rows import budgets_df


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def first_amount(x):
    from decimal import Decimal

    return Decimal(x).quantize(Decimal("0.01"))


def test_snapshot_refuses_to_overwrite_its_input(spark):
    source = os.path.join(data_dir("sf0.001"), "budgets.parquet")
    budgets = spark.read.parquet(source)
    with pytest.raises(InvalidDataError):
        write_snapshot(budgets, source)
    path = write_snapshot(budgets)
    again = spark.read.parquet(path)
    with pytest.raises(InvalidDataError):
        write_snapshot(again.where(F.col("budget_id") > 0), path)
    assert again.count() == budgets.count()
    with pytest.raises(InvalidDataError):
        write_snapshot(budgets, path)


def test_import_over_uploaded_files_reports_file_lines(spark, scratch_dir):
    from spendguard.plans.write_jobs import import_budget_files

    root = os.path.join(scratch_dir, f"import-{uuid.uuid4().hex}")
    header = ",".join(reversed(BUDGET_COLUMNS))
    # Made-up upload with one bad amount on line 3.
    _write(
        f"{root}/jan.csv",
        f"{header}\nEmail,5,,31-01-2024,01-01-2024,100,Food,u,501\nEmail,5,,31-01-2024,01-01-2024,abc,Food,u,502\n",
    )
    result = import_budget_files(spark, root, budgets_df(spark, []))
    assert [(r.source_file, r.line_no, r.budget_id, r.reason) for r in result.rejects.collect()] == [
        ("jan.csv", 3, "502", "AMOUNT_INVALID")]
    (row,) = result.budgets.collect()
    assert (row.budget_id, row.comments, row.alert_threshold, row.alert_preference) == (501, "NA", 5, "Email")
