"""Looking up a batch of keys in a large table.

A batch of requests names a few budgets and users; the budgets table may be huge. The table is
first filtered by a semi-join with the batch's keys, and only the filtered rows take part in
later joins. Spark sends the keys to every task when their size in bytes, estimated before the
job or measured while it runs, is below ``spark.sql.autoBroadcastJoinThreshold``. Larger batches
are joined by a shuffle. Nothing is counted beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose ``on`` columns equal some row of ``keys`` (nulls never match)."""
    wanted = keys.select(*on)
    for c in on:
        wanted = wanted.where(F.col(c).isNotNull())
    return table.join(wanted, on, "left_semi")
