"""Tables that a stream keeps current, stored as one directory per micro-batch.

Each micro-batch adds the rows it changed under ``batch_id=N``. A batch replayed after a failure
finds its committed directory in place. Every so often the current rows are stored in one piece,
and readers start from there, so reading does not grow with the stream's history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
COMPACTED = "compacted"


def committed(spark: SparkSession, directory: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{directory}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's output under ``batch_id=N``.

    A micro-batch replayed after a failure produces the same output, so a directory that was
    already committed is kept as it is; only an incomplete attempt of the same batch is replaced.
    """
    target = f"{path}/{BATCH_COLUMN}={batch_id}"
    if not committed(df.sparkSession, target):
        df.write.mode("overwrite").parquet(target)


def batches(spark: SparkSession, path: str, above: int = -1, below: int | None = None) -> list[int]:
    """The committed ``batch_id=N`` directories under ``path`` with above < N < below, ascending.

    This lists names; no data is read. A batch still being written has no commit mark yet.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    found = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH_COLUMN}="))
    return [n for n in found if n > above and (below is None or n < below) and committed(spark, f"{path}/{BATCH_COLUMN}={n}")]


def published(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Rows that the batches under ``path`` published, each with its ``batch_id``; None before the first.

    Only the newest compaction and the batches after it are read, so reading does not grow with
    the stream's history.
    """
    base = max(batches(spark, f"{path}/{COMPACTED}", below=below), default=-1)
    found = [f"{path}/{BATCH_COLUMN}={n}" for n in batches(spark, path, base, below)]
    if base >= 0:
        found.append(f"{path}/{COMPACTED}/{BATCH_COLUMN}={base}")
    if not found:
        return None
    batch = F.regexp_extract(F.col("_metadata.file_path"), rf".*{BATCH_COLUMN}=([0-9]+)/", 1).cast("bigint")
    return spark.read.parquet(*found).withColumn(BATCH_COLUMN, batch)


def compact(path: str, batch_id: int, every: int, current: Callable[[], DataFrame]) -> None:
    """After every ``every``-th batch, stores the current rows in one piece for later reads to start from.

    Nothing is deleted. Batches that a compaction covers are no longer read and may be removed
    by the usual retention rules.
    """
    if every and batch_id % every == every - 1:
        write_batch(current(), f"{path}/{COMPACTED}", batch_id)
