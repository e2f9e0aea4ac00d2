"""Removing passages that repeat anywhere in a corpus, by level-wise doubling.

A window of words that occurs twice contains a half-length window that occurs twice. So half
windows are compared first, and only where one repeats is the text extended to full length. Of
the half windows inside a full one, just the one with the smallest hash is compared; equal
windows choose alike, so nothing is missed and far fewer rows are shuffled.

Extended texts are compared as whole runs first (all windows that chose the same half window).
A run that repeats earlier is removed outright, which settles the inside of copied passages.
Only where the surroundings differ, at the edges of passages, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.storage import stored
from spendguard.llm.words import mixed, span_hashes, split_words, window_hashes, word_hashes

WINDOW = 20


def _runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same half window: its hash, the run's hash, first start, length."""
    half = window // 2
    n = len(hashes) - window + 1
    halves = mixed(window_hashes(hashes, half))
    low, chosen = halves[:n].copy(), np.arange(n)
    for i in range(1, window - half + 1):
        other = halves[i : i + n]
        less = other < low
        low[less] = other[less]
        chosen[less] = np.flatnonzero(less) + i
    starts = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    lengths = np.diff(np.append(starts, n))
    return low[starts], span_hashes(hashes, starts, starts + lengths + window - 1), starts, lengths


def _repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """All runs whose half window occurs more than once in the corpus."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = split_words(text)
                if len(words) >= window:
                    half, run, starts, lengths = _runs(word_hashes(words), window)
                    found.append((half, run, np.full(len(starts), doc_id), starts, lengths))
            if found:
                half, run, ids, starts, lengths = map(np.concatenate, zip(*found))
                yield pd.DataFrame(
                    {"half": half.view(np.int64), "run": run.view(np.int64), "doc_id": ids, "start": starts.astype(np.int32), "n": lengths.astype(np.int32)}
                )

    found = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(runs, "half long, run long, doc_id long, start int, n int")
    repeated = stored(found.groupBy("half").agg(F.count("*").alias("times")).where("times > 1").select("half"), "substring-halves")
    return stored(found.join(repeated, "half", "left_semi"), "substring-runs")


def _window_rows(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Every window of the given runs, with a 128-bit hash of its words."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, starts, lengths in zip(batch["doc_id"], batch["text"], batch["starts"], batch["lengths"]):
                hashes = word_hashes(split_words(text))
                at = np.unique(np.concatenate([np.arange(s, s + n) for s, n in zip(starts, lengths)]))
                at = at[at <= len(hashes) - window]
                found.append((window_hashes(hashes, window)[at], window_hashes(mixed(hashes), window)[at], np.full(len(at), doc_id), at))
            if found:
                one, two, ids, at = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"one": one.view(np.int64), "two": two.view(np.int64), "doc_id": ids, "start": at.astype(np.int32)})

    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    wanted = wanted.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.n").alias("lengths"))
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInPandas(windows, "one long, two long, doc_id long, start int")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans made of windows whose words also start earlier: doc_id, start, length (in words).

    Earlier means in a document of smaller id, or earlier in the same one. Spans may overlap.
    """
    runs = _repeated_runs(docs, window)
    place = F.struct("doc_id", "start")
    same_run = ["half", "run", "n"]
    firsts = stored(runs.groupBy(*same_run).agg(F.min(place).alias("first")), "substring-firsts")
    copies = runs.join(firsts, same_run).where(place > F.col("first"))
    whole = copies.select("doc_id", "start", (F.col("n") + window - 1).alias("length"))

    varied = firsts.groupBy("half").agg(F.count("*").alias("runs")).where("runs > 1").select("half")
    edges = firsts.join(varied, "half", "left_semi").select("first.doc_id", "first.start", "n")
    windows = stored(_window_rows(docs, edges, window), "substring-windows")
    first = windows.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    first = stored(first, "substring-first-windows")
    single = windows.join(first, ["one", "two"]).where(place > F.col("first"))
    return whole.unionByName(single.select("doc_id", "start", F.lit(window).alias("length")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of windows that also start earlier.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and kept_text (the kept
    words joined by one space). Null, empty and short texts lose nothing. Rows that share a
    doc_id count as one document, and rows without a doc_id are neither compared nor changed.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    spans = spans.select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.length").alias("lengths"))

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, lengths in zip(batch["doc_id"], batch["text"], batch["starts"], batch["lengths"]):
                words = split_words(text)
                n = len(words)
                if starts is not None:
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, np.minimum(starts, n), 1)
                    np.add.at(edges, np.minimum(starts + lengths, n), -1)
                    words = list(compress(words, np.cumsum(edges[:n]) == 0))
                rows.append((doc_id, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        kept, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without repeated passages of 20 words or more, the kept text as a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
