"""Cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendguard.sources.snapshots import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs only
    the tasks it was running, and iterative jobs keep short plans.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
