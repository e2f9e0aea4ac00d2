"""Ranked lexical search without random access (NRA).

For every search term, a task sorts its documents by what the term adds to their score, and reads
these lists in step from the top. A document's score then lies between what has been seen of it and
that plus the next entry of every list it was not seen in. Documents whose upper end falls below
the best scores found so far drop out. Reading goes on until the scores of all that are left
are exact, so membership, order and ties are certain.

Every task carries its best documents from batch to batch. The longer it runs, the earlier its
reading stops. Only the best documents of each task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendguard.llm.storage import stored

BEST = 50
BLOCK_CHARS = 1_000_000
FIRST_READ = 64  # entries of every list in the first step; each later step reads twice as many

#: Letters and digits stay, A-Z become lower case, other ASCII separates. Bytes of other characters stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats; none for null."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split() if text else []


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats), and the numbers and counts of the terms in ``vocabulary``.

    Documents without any term are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, numbers, times = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                numbers.extend(held)
                times.extend(held.values())
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


class Postings:
    """One batch of documents as a list per term, sorted by the part of the score the term gives."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        length = batch.column("n").to_numpy()
        lists = batch.column("terms")
        term, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(length)), np.diff(lists.offsets.to_numpy()))
        mass = 50 + 50 * length * n_docs // n_terms
        part = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * mass[doc]))
        order = np.lexsort((doc, -part, term))
        self.doc, self.part = doc[order], part[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def best(self, wanted: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places in the batch) that may be among the best ``k``, with exact scores.

        ``least`` is the score of the last of ``k`` documents known already; lower ones don't count.
        """
        at, end = self.starts[wanted], self.starts[wanted + 1]
        some = end > at
        at, end = at[some], end[some]
        lower = np.zeros(len(self.doc_ids), np.int64)
        seen = np.zeros((len(at), len(lower)), bool)
        left, step = None, FIRST_READ  # documents still possible; None while unseen ones are
        while True:
            stop = np.minimum(at + step, end)
            counts = stop - at
            which = np.repeat(np.arange(len(at)), counts)
            entry = np.arange(len(which)) + np.repeat(at - np.cumsum(counts) + counts, counts)
            np.add.at(lower, self.doc[entry], self.part[entry])
            seen[which, self.doc[entry]] = True
            at, step = stop, 2 * step
            following = np.where(at < end, self.part[np.minimum(at, len(self.part) - 1)], 0) if len(at) else np.zeros(0, np.int64)
            known = lower if left is None else lower[left]
            kth = max(least, int(np.partition(known, -k)[-k]) if len(known) >= k else 0, 1)
            if left is None:
                if following.sum() >= kth:
                    continue
                left = np.flatnonzero(lower)
            missing = following @ ~seen[:, left]
            possible = lower[left] + missing >= kth
            left, missing = left[possible], missing[possible]
            if not missing.any():
                return left, lower[left]


def _best_per_task(counted: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        best = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i in range(len(items))}  # doc_ids, scores
        for batch in batches:
            postings = Postings(batch, weights, n_docs, n_terms)
            for i, (_, wanted) in enumerate(items):
                ids, scores = best[i]
                found, exact = postings.best(wanted, k, int(scores[-1]) if len(scores) == k else 0)
                if len(found):
                    ids, scores = np.concatenate((ids, postings.doc_ids[found])), np.concatenate((scores, exact))
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
        for i, (ids, scores) in best.items():
            if len(ids):
                columns = [pa.array(np.full(len(ids), items[i][0])), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for every search item: item_id, rank (from 1), doc_id and score.

    Scores weigh rare terms more and long documents less. Only scores above 0 count, and equal ones are
    ranked by ascending doc_id. Null and empty texts and items match nothing, as do rows without an
    id. Items that share an id are searched as one. A repeated document is listed repeatedly.

    Items are the query set: blocks of about ``block_chars`` characters are sent to all tasks, one
    block after the other.
    """
    usable = items.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = 1 + int(usable.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    parts = []
    for block in range(blocks):
        asked: dict[int, set[bytes]] = {}
        for row in usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(row["item_id"], set()).update(terms(row["text"]))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        counted = stored(term_counts(docs.where("doc_id is not null"), vocabulary), "search-terms")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per search term
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        wanted = [(i, np.array(sorted(vocabulary[t] for t in words), np.int64)) for i, words in sorted(asked.items()) if words]
        found = _best_per_task(counted, wanted, weights, n_docs, n_terms or 1, k)
        # First within parts of the documents, so that no task gets an item's finds from all tasks.
        found = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "item_id", "part")
        parts.append(stored(_ranked(found, k, "item_id").select("item_id", "rank", "doc_id", "score"), "search-best"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 ``documents`` most similar in words to each ``benchmark`` item."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
