"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, score string, shard string, label string, row string"


def docs_df(spark, texts, lang="en", source="web"):
    """Documents 0, 1, ... with the given texts, plus columns whose names the operators use themselves."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text, src = text if isinstance(text, tuple) else (i, text, source)
        rows.append((doc_id, text, lang, src, len(text or ""), *["x"] * 6))
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n=120, vocabulary=400):
    chance = random.Random(seed)
    return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(n))


#: Null, empty, blank and one-word texts, odd spaces, accents and a very long text.
ODD = [None, "", " \n\t ", "one", "a b c\x0bd", "Zoë naïve ÀÉ", prose(99, 30_000), "dup text here", "dup text here"]
