"""Mixing sources to target weights, measured in words.

Every document gets a random key from a hash. Within a source, documents are ordered by that
key and taken until the source's budget is reached; a budget above the source's size
repeats the whole source first. The order is never materialised: word counts are summed per
key range, prefix sums over the ranges find the range in which a budget runs out, and only that
range is sorted. A source is therefore described by one row (its cut), however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendguard.llm.storage import stored
from spendguard.llm.words import WORD

KEY_RANGE_BITS = 12  # 4,096 key ranges per source


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, text, F.lit(seed))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Each source's target. ``sizes`` has one row per source: source, source_size.

    Sources in code point order, null last, take the weights in turn. Together they get
    ``share`` times all words, split by weight. No target exceeds ``max_epochs`` times its
    source; the excess goes to the others by weight. Ordered by how early they reach that
    limit, the limited sources are a prefix, so the level shared by the rest has a closed form.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = (
        ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("reached_at", F.col("limit") / F.col("weight"))
    )
    earlier = Window.orderBy("reached_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("reached_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def mixing_cuts(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """One row per source: its target, whole repeats, and where its last, partial pass ends.

    ``sized`` has source, size and key for every document. ``cut_words`` is what a document at
    the cut key still contributes.
    """
    key_range = F.shiftright("key", 64 - KEY_RANGE_BITS)
    ranges = stored(
        sized.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("words")), "mix-ranges"
    )
    budgets = source_targets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs
    ).withColumn("budget", F.round("target").cast("long"))
    budgets = stored(
        budgets.withColumn("repeats", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0)).withColumn(
            "rest", F.col("budget") - F.col("repeats") * F.col("source_size")
        ),
        "mix-budgets",
    )
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])

    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    ends = prefix.join(budgets, same_source(prefix, budgets)).where(
        (F.col("rest") >= F.col("before")) & (F.col("rest") < F.col("before") + F.col("words"))
    ).select(prefix["source"], "key_range", (F.col("rest") - F.col("before")).alias("left_over"))
    ends = stored(ends, "mix-ends")

    # Only the ranges in which a budget runs out are sorted. Equal keys (repeated rows) share the rest.
    keyed = sized.withColumn("key_range", key_range)
    last = keyed.join(ends, same_source(keyed, ends) & (keyed["key_range"] == ends["key_range"])).groupBy(
        keyed["source"], "key", "left_over"
    ).agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    in_range = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        last.withColumn("start", F.coalesce(F.sum("words").over(in_range), F.lit(0)))
        .where((F.col("left_over") >= F.col("start")) & (F.col("left_over") < F.col("start") + F.col("words")))
        .select("source", F.col("key").alias("cut_key"), F.expr("(left_over - start) div copies").alias("cut_words"))
    )
    return stored(
        budgets.join(cut, same_source(budgets, cut), "left").select(
            budgets["source"], "source_size", "target", "repeats", "cut_key", "cut_words"
        ),
        "mix-cuts",
    )


def _with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds the cut of each row's source, and ``partial``: the words its last pass takes."""
    joined = docs.join(cuts.withColumnRenamed("source", "cut_source"), docs["source"].eqNullSafe(F.col("cut_source")), "left")
    partial = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    )
    return joined.withColumn("partial", partial).drop("cut_source")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), mixing_key(F.col("doc_id"), F.col("text"), seed).alias("key")
    )


def mix_plan(docs: DataFrame, *, seed: int = 42, **targets) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, size, source_size, target (of its source) and taken. Null and empty texts
    have size 0 and are taken 0 times; documents without a source form a source of their own;
    repeated rows are taken alike. The same input and seed give the same mix on any cluster.
    """
    sized = stored(_sized(docs, seed), "mix-sizes")
    taken = F.col("repeats") * F.col("size") + F.col("partial")
    return _with_cuts(sized, mixing_cuts(sized, **targets)).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, *, seed: int = 42, **targets) -> DataFrame:
    """The mix itself, with the columns of ``docs``: rows repeat as often as the mix takes them.

    Documents stay whole. Where a source's budget runs out within a document, its last copy is
    kept if at least half of it fits, so a source misses its budget by at most half a document
    (repeated rows are kept or left out together). Documents without words cost nothing and are
    kept once.
    """
    cuts = mixing_cuts(stored(_sized(docs, seed), "mix-sizes"), **targets)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["source"],
        word_count(docs["text"]).alias("size"),
        mixing_key(docs["doc_id"], docs["text"], seed).alias("key"),
    )
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("repeats") + (2 * F.col("partial") >= F.col("size")).cast("int"))
    planned = _with_cuts(rows, cuts).select("row", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return planned.select("row.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard mix of ``documents``: weights 5, 2, 1 in turn, 1.5 times all words, at most two passes."""
    return mix_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
