"""Snapshot directories: how edited tables are persisted without a transactional table format.

A Parquet directory cannot be updated in place, and overwriting the directory a job is reading
destroys the data. So every write goes to a new directory, and a job refuses to write where it
reads. New directories live under the cluster's shared folder, named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from spendguard.errors import InvalidDataError


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It comes from ``spark.checkpoint.dir``. Only a local session without that setting gets a
    fresh folder of its own; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors and does not survive losing one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise InvalidDataError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendguard-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, name: str) -> str:
    """A directory path that does not exist yet, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else path
    return os.path.normpath(local).rstrip("/")


def input_paths(df: DataFrame) -> list[str]:
    """The files a DataFrame's scans read (empty for data built in memory)."""
    try:
        return list(df.inputFiles())
    except Exception:  # a plan without file scans
        return []


def refuse_overwrite(df: DataFrame, target: str) -> None:
    """Fail before any data is touched if ``target`` is, contains or lies inside a path ``df`` reads."""
    tgt = _normalise(target)
    for src in input_paths(df):
        s = _normalise(src)
        if s == tgt or s.startswith(tgt + "/") or tgt.startswith(s + "/"):
            raise InvalidDataError(f"refusing to write {target}: the job reads from it")


def write_snapshot(df: DataFrame, target: str | None = None, name: str = "budgets") -> str:
    """Write ``df`` as a new Parquet snapshot directory and return its path.

    The target must not exist (``errorifexists``), so an old snapshot is never replaced, and it
    must not be a path the DataFrame reads from.
    """
    spark = df.sparkSession
    if target is None:
        target = new_location(spark, name)  # nothing can be read from there yet
    else:
        refuse_overwrite(df, target)
        if path_exists(spark, target):
            raise InvalidDataError(f"refusing to write {target}: it already exists")
    df.write.mode("errorifexists").parquet(target)
    return target


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
