"""Structured Streaming over the expense feed.

Two continuous jobs:

* ``start_expense_ingest`` keeps a table holding each expense once. Records with a missing
  required value go to a quarantine table instead.
* ``start_spend_stream`` keeps all-time spend per user and category, publishing the groups
  that changed after each micro-batch.

Re-delivered records are dropped by a streaming de-duplication on ``ids``. No watermark is
used: the service counts a record however late it arrives, so the de-duplication state keeps
every id seen (a RocksDB state store, ``spark.sql.streaming.stateStore.providerClass``, keeps
that state on local disk of the executors rather than in memory). Progress lives in the
checkpoint; every sink either is Spark's exactly-once file sink or writes a directory named by
the micro-batch id, so a batch replayed after a failure finds its committed output in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendguard.schemas import EXPENSE_REQUIRED, EXPENSES, TOTAL
from spendguard.streaming import logs


def read_expense_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The expense feed: Parquet files arriving in ``source``, read with the fixed schema."""
    reader = spark.readStream.schema(EXPENSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _complete(c: str):
    return F.col(c).isNotNull()


def _has_required(stream: DataFrame):
    cond = None
    for c in EXPENSE_REQUIRED:
        cond = _complete(c) if cond is None else cond & _complete(c)
    return cond


def with_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def start_expense_ingest(
    stream: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Starts the ingest: one row per ``ids`` into ``table_path``, incomplete records quarantined.

    Both outputs use Spark's file sink, which commits each micro-batch exactly once through its
    own log; readers that read the directory with ``spark.read`` see only committed batches.
    """
    complete = _has_required(stream)
    clean = stream.where(complete).dropDuplicates(["ids"])
    rejected = stream.where(~complete)
    queries = []
    for df, path, name in ((clean, table_path, "table"), (rejected, quarantine_path, "quarantine")):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .outputMode("append")
        )
        queries.append(with_trigger(writer, trigger).start())
    return queries


def distinct_stream(stream: DataFrame, columns: list[str]) -> DataFrame:
    return stream.select("ids", *columns).dropDuplicates(["ids"])


def start_spend_stream(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Starts all-time spend per (user_id, category_name); each batch publishes its changed groups."""
    totals = (
        distinct_stream(stream, ["user_id", "category_name", "amount"])
        .groupBy("user_id", "category_name")
        .agg(F.sum("amount").cast(TOTAL).alias("spent"))
    )
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch, output_path, batch_id)
        logs.compact(output_path, batch_id, compact_every, lambda: current_spend(spark, output_path))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def current_spend(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest published total of every group: the value from the newest batch that changed it."""
    totals = logs.published(spark, output_path)
    if totals is None:
        raise FileNotFoundError(f"no batches under {output_path}")
    return totals.groupBy("user_id", "category_name").agg(F.max_by("spent", logs.BATCH_COLUMN).alias("spent"))
