"""Prepares the document corpus for training: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and works on everything the stage before it kept. Its
result is written to the shared folder and read back, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendguard.llm.decontamination import without_benchmark_items
from spendguard.llm.mixing import mixed_documents
from spendguard.llm.quality import good_documents
from spendguard.llm.sharding import shard_documents
from spendguard.llm.simhash import without_near_duplicates
from spendguard.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with cutoffs proven on the labelled ones."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return without_near_duplicates(docs, shingle=3, distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their target weights; documents repeat as often as the mix takes them."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and the place in it of every document of the mix."""
    return shard_documents(docs, 16)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
