"""The feed of changed budgets that alert jobs follow.

Whoever edits budgets appends what changed to a folder, version by version. A change holds the
budget's new values and the owner and category it had before, so a reader can find what it stored
for the budget without searching everything. The first version is the whole table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendguard.schemas import BUDGETS
from spendguard.streaming import logs

WATCHED = ["user_id", "category", "amount", "start_date", "end_date"]
BUDGET_CHANGES = T.StructType(
    [
        *[BUDGETS[c] for c in ("budget_id", *WATCHED)],
        T.StructField("removed", T.BooleanType()),
        T.StructField("old_user_id", T.StringType()),
        T.StructField("old_category", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


def changed_budgets(after: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The budgets that differ between two states of the table; all of them if there was none before."""
    if before is None:
        gone = F.lit(None).cast("string")
        return after.select("budget_id", *WATCHED, F.lit(False).alias("removed"), gone.alias("old_user_id"), gone.alias("old_category"))
    old = before.select("budget_id", F.lit(True).alias("_was"), *[F.col(c).alias(f"_{c}") for c in WATCHED])
    both = after.select("budget_id", F.lit(True).alias("_is"), *WATCHED).join(old, "budget_id", "full")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in WATCHED), F.col("_is").isNotNull() & F.col("_was").isNotNull())
    return both.where(~same).select(
        "budget_id", *WATCHED, F.col("_is").isNull().alias("removed"), F.col("_user_id").alias("old_user_id"), F.col("_category").alias("old_category")
    )


def publish_changes(changes: DataFrame, feed: str, version: int) -> None:
    """Appends one version to the feed. A version published before is left alone.

    A repeated attempt after a failure adds equal rows, which readers count once.
    """
    target = f"{feed}/version-{version:012d}"
    if not logs.committed(changes.sparkSession, target):
        columns = [F.col(f.name).cast(f.dataType) for f in BUDGET_CHANGES.fields[:-1]]
        changes.select(*columns, F.lit(version).cast("long").alias("version")).write.mode("append").parquet(target)


def read_change_stream(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream. The folder must exist, so publish the first version before."""
    reader = spark.readStream.schema(BUDGET_CHANGES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed)
