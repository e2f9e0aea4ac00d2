"""Change requests applied as they arrive.

Every request takes effect alone, in order of submission, on the table that the earlier ones left.
The job keeps the current budgets in a table, writes one outcome per request, and appends the
changed budgets to a feed that alert jobs follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendguard.plans.requests import apply_in_order
from spendguard.schemas import BUDGET_COLUMNS, BUDGET_REQUESTS
from spendguard.streaming import logs
from spendguard.streaming.budget_changes import changed_budgets, publish_changes
from spendguard.streaming.expenses import with_trigger


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request feed: Parquet files arriving in ``source`` in order of submission."""
    reader = spark.readStream.schema(BUDGET_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def open_budget_table(budgets: DataFrame, table: str, feed: str) -> None:
    """Stores the budgets from which the service starts and publishes them as the feed's first version.

    Opening a table again changes nothing.
    """
    logs.write_batch(budgets.select(*BUDGET_COLUMNS, F.lit(False).alias("removed")), f"{table}/budgets", 0)
    publish_changes(changed_budgets(budgets), feed, 0)


def _current(published: DataFrame) -> DataFrame:
    row = F.struct(*BUDGET_COLUMNS[1:], "removed")
    latest = published.groupBy("budget_id").agg(F.max_by(row, logs.BATCH_COLUMN).alias("row")).select("budget_id", "row.*")
    return latest.where(~F.col("removed")).drop("removed")


def current_budgets(spark: SparkSession, table: str) -> DataFrame:
    """The budgets as the newest finished micro-batch left them."""
    return _current(logs.published(spark, f"{table}/budgets"))


def request_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """One row per request so far, with its error code: null on success."""
    return logs.published(spark, f"{table}/outcomes").drop(logs.BATCH_COLUMN)


def start_request_stream(
    requests: DataFrame, table: str, feed: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 100
) -> StreamingQuery:
    """Starts applying a stream of requests to the table that ``open_budget_table`` made."""
    spark = requests.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1  # the table as opened is number 0
        # Kept while the batch is applied, which looks at the table several times: finding each budget's newest row takes a shuffle.
        before = _current(logs.published(spark, f"{table}/budgets", below=number)).persist()
        try:
            result = apply_in_order(batch, before)
            logs.write_batch(result.outcomes, f"{table}/outcomes", number)
            publish_changes(result.changes, feed, number)
            logs.write_batch(result.changes.select(*BUDGET_COLUMNS, "removed"), f"{table}/budgets", number)
        finally:
            before.unpersist()
        current = lambda: _current(logs.published(spark, f"{table}/budgets")).withColumn("removed", F.lit(False))
        logs.compact(f"{table}/budgets", number, compact_every, current)

    return with_trigger(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), trigger).start()
