"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from spendguard.llm import ranking
from tests.llm.rows import ODD, docs_df, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [
    (1, "w1 w2 w3 W3 w399"),
    (2, prose(3, 60)),
    (3, None),
    (4, "..."),
    (5, "zoë naïve dup unheard"),
    (6, "W7-w8"),
    (6, "w9"),
    (None, "w1"),
]


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in texts]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in ITEMS:
        if item is not None:
            asked.setdefault(item, set()).update(plain_terms(text))
    found = set()
    for item, words in asked.items():
        scores = []
        for i, c in counts:
            mass = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * mass)) for t in words if t in c
            )
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block_chars", [1_000_000, 50])
def test_best_documents_match_scoring_all(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranking, "FIRST_READ", 2)
    texts = [*ODD, *[prose(i, 10 + i) for i in range(150)], *[prose(7, 17)] * 20]  # many equal scores
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, score string")
        rows = ranking.best_documents(docs_df(spark, texts).repartition(2), items, k=7, block_chars=block_chars).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, rows)) == sorted(plain_ranking(list(enumerate(texts)), 7))


def test_reading_stops_before_the_lists_end(spark, monkeypatch):
    reads = []
    add = np.add
    class Counting:
        def __getattr__(self, name):
            return getattr(add, name)
        def at(self, target, where, values):
            reads.append(len(where))
            add.at(target, where, values)
    docs = docs_df(spark, ["rare " * 9 if i < 3 else "common rare words " + "filler " * (i % 90) for i in range(5000)])
    batch = ranking.term_counts(docs, {b"rare": 0}).toArrow().combine_chunks().to_batches()[0]
    postings = ranking.Postings(batch, np.array([1000]), 5000, 250_000)
    monkeypatch.setattr(ranking.np, "add", Counting())
    found, scores = postings.best(np.array([0]), 3, 0)
    assert sorted(postings.doc_ids[found].tolist()) == [0, 1, 2] and len(set(scores.tolist())) == 1
    assert sum(reads) < 200


def test_registered_columns_and_empty_tables(spark, tmp_path):
    docs_df(spark, ["a b", "b c"]).write.parquet(f"{tmp_path}/full/documents.parquet")
    docs_df(spark, []).write.parquet(f"{tmp_path}/empty/documents.parquet")
    for folder in ("full", "empty"):
        spark.createDataFrame([(1, "a")], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    found = ranking.benchmark_neighbours(spark, f"{tmp_path}/full")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found.collect()] == [(1, 1, 0)]
    assert ranking.benchmark_neighbours(spark, f"{tmp_path}/empty").count() == 0
