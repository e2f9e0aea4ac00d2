"""Hashed word features, samples of labelled texts, and fitting linear models on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendguard.llm.words import split_words

FEATURE_BITS = 18
BEGINNINGS = (4, 5, 6, 7)
MOST_PER_LABEL = 1000
ROUNDS = 150
CERTAIN = 10.0
PENALTY = 1e-4
REMEMBERED_WORDS = 200_000
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-"


def word_features(word: bytes) -> list[int]:
    """Feature numbers of a word: itself in lower case without punctuation around it, its beginnings, and its shape.

    The shape is whether it is in capitals and what punctuation it carries.
    """
    written = word.decode("utf-8", "replace")
    bare = written.strip(EDGES)
    letters = bare.lower()
    parts = [letters, *(f"{letters[:k]}-" for k in BEGINNINGS if len(letters) > k)] if letters else []
    shape = ("A" if len(bare) > 1 and bare.isupper() else "") + written.replace(bare, " ", 1)[:8]
    if shape != " ":
        parts.append(f" {shape}")
    return [xxhash.xxh3_64_intdigest(p.encode("utf-8", "replace")) >> (64 - FEATURE_BITS) for p in parts]


def repetition(words: int, distinct: int) -> int:
    """The feature for how much a text repeats its words, in tenths, comparing texts of like length."""
    name = f" repeats {10 * distinct // max(1, words)} {words.bit_length()}"
    return xxhash.xxh3_64_intdigest(name.encode()) >> (64 - FEATURE_BITS)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's features and their values: those of its distinct words, scaled by their number, and its repetition."""
    words = split_words(text)
    distinct = set(words)
    found = [i for w in sorted(distinct) for i in word_features(w)]
    values = np.full(len(found) + 1, 1 / np.sqrt(max(1, len(distinct))), np.float32)
    values[-1] = 1
    return np.array([*found, repetition(len(words), len(distinct))], np.uint32), values


def text_scorer(weights: np.ndarray) -> Callable[[str | None], float]:
    """A function from a text to its linear score. The weights of words seen before are remembered."""
    known: dict[bytes, float] = {}

    def score(text: str | None) -> float:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words = split_words(text)
        distinct, total = set(words), 0.0
        for word in distinct:
            weight = known.get(word)
            if weight is None:
                weight = known[word] = float(sum(weights[i] for i in word_features(word)))
            total += weight
        return total / np.sqrt(max(1, len(distinct))) + float(weights[repetition(len(words), len(distinct))])

    return score


@dataclass
class Vectors:
    """Sparse rows: entry k adds ``value[k]`` times feature ``feature[k]`` to row ``row[k]``."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    n: int

    @staticmethod
    def of(features: list[np.ndarray], values: list[np.ndarray]) -> Vectors:
        """From each row's features and values. Features of a single entry are left out; they tell nothing."""
        flat = np.concatenate([*features, np.empty(0, np.uint32)])
        shared = np.bincount(flat, minlength=1 << FEATURE_BITS)[flat] > 1
        row = np.repeat(np.arange(len(features)), np.array([len(f) for f in features], np.int64))[shared]
        return Vectors(row, flat[shared].astype(np.int64), np.concatenate([*values, np.empty(0, np.float32)])[shared], len(features))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, self.n)

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """The transposed product: each feature's gradient from each row's error."""
        return np.bincount(self.feature, self.value * errors[self.row], 1 << FEATURE_BITS)


@dataclass
class Sample:
    label: np.ndarray
    weight: np.ndarray
    texts: Vectors
    altered: Vectors  # difference that the alteration of a text makes; empty rows where none


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: Column, alter: Callable[[str], str] | None = None, most: int = MOST_PER_LABEL
) -> Sample:
    """Features of up to ``most`` labelled texts of each label value, computed on the executors.

    Hashes of the ids choose the texts, so every run takes the same. Weights make up for label
    values that were sampled more thinly. With ``alter``, the sample also holds how altering a
    text changes its features. Texts are not sent to the driver.
    """
    labels = labels.select("doc_id", label.alias("label")).where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}  # one row per label value
    if not counts:
        empty = Vectors.of([], [])
        return Sample(np.empty(0), np.empty(0), empty, empty)
    chosen = None
    for value in sorted(counts):
        part = labels.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, given in zip(batch["doc_id"], batch["text"], batch["label"]):
                found, values = text_features(text)
                other = alter(text) if alter and text else text
                change, by = np.empty(0, np.uint32), np.empty(0, np.float32)
                if other != text:
                    new, new_values = text_features(other)
                    change, by = np.concatenate((new, found)), np.concatenate((new_values, -values))
                rows.append((doc_id, float(given), found.tobytes(), values.tobytes(), change.tobytes(), by.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "label", "found", "values", "change", "by"])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most ``most`` ids per label value
        .mapInPandas(features, "doc_id long, label double, found binary, values binary, change binary, by binary")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    share = rows["label"].map({float(k): v for k, v in counts.items()}) / rows["label"].map(rows["label"].value_counts())
    read = lambda column, kind: [np.frombuffer(x, kind) for x in rows[column]]
    return Sample(
        rows["label"].to_numpy(float),
        (share / share.mean()).to_numpy(float),
        Vectors.of(read("found", np.uint32), read("values", np.float32)),
        Vectors.of(read("change", np.uint32), read("by", np.float32)),
    )


def informativeness(sample: Sample) -> np.ndarray:
    """How far each feature's labels lie from the average, in standard errors.

    Features are scaled by it, so a few labelled texts suffice to tell telling words from chance.
    Beyond ``CERTAIN`` standard errors a feature counts as certain.
    """
    centred = sample.label - np.average(sample.label, weights=sample.weight)
    present = Vectors(sample.texts.row, sample.texts.feature, np.ones(len(sample.texts.row)), sample.texts.n)
    variance = np.average(centred**2, weights=sample.weight)
    errors = np.abs(present.spread(centred * sample.weight)) / np.sqrt(present.spread(sample.weight) * variance + 1)
    return np.minimum(errors, CERTAIN)


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rate: float = 0.3) -> np.ndarray:
    """Follows a gradient with steps adapted to each coordinate (Adam)."""
    at, first, second = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, ROUNDS + 1):
        g = gradient(at)
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        at -= rate * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
