"""Grading texts with ordinal regression.

Ratings such as poor, mixed and good are ordered but not evenly spaced. A cumulative-link model
keeps one set of word weights and one threshold between each pair of neighbouring grades: the
chance that a text is better than grade k is a logistic function of its score minus threshold k.
From these follow the expected grade and the chance of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.features import (
    FEATURE_BITS,
    MOST_PER_LABEL,
    PENALTY,
    Sample,
    informativeness,
    labelled_sample,
    minimise,
    sigmoid,
    text_scorer,
)

WANTED_GRADE = 1
LEAST_CHANCE = 0.5


def fit(sample: Sample, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature, and ``top`` increasing thresholds between grades 0 to ``top``."""
    if not len(sample.label):
        return np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(top)
    scale, n, size = informativeness(sample), len(sample.label), 1 << FEATURE_BITS
    grade = sample.label.astype(int)

    def thresholds(at: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(at[size], np.exp(at[size + 1 :])))  # steps are positive, so the order holds

    def gradient(at: np.ndarray) -> np.ndarray:
        cut = np.concatenate(([-40.0], thresholds(at), [40.0]))
        score = sample.texts.scores(at[:size] * scale)
        below, above = sigmoid(cut[grade] - score), sigmoid(cut[grade + 1] - score)
        likely = np.maximum(above - below, 1e-9)
        slope_below, slope_above = below * (1 - below) / likely, above * (1 - above) / likely
        by_score = sample.weight * (slope_above - slope_below) / n
        by_cut = np.bincount(grade, sample.weight * slope_below / n, top + 1)[1:] - np.bincount(grade + 1, sample.weight * slope_above / n, top + 2)[1 : top + 1]
        by_step = np.cumsum(by_cut[::-1])[::-1]
        by_step[1:] *= np.exp(at[size + 1 :])
        return np.concatenate((sample.texts.spread(by_score) * scale + PENALTY * at[:size], by_step))

    at = minimise(gradient, np.zeros(size + top))
    return (at[:size] * scale).astype(np.float32), thresholds(at)


def grade_texts(docs: DataFrame, ratings: DataFrame, top: int, wanted: int, most: int = MOST_PER_LABEL) -> DataFrame:
    """Grades every whole text: doc_id, expected_grade and wanted_chance (of ``wanted`` or better).

    ``ratings`` has doc_id and grade, an integer from 0 to ``top``; at most ``most`` texts of each
    grade are learned from. One row per row of ``docs``. Texts without words get the grades that
    the thresholds alone imply.
    """
    weights, thresholds = fit(labelled_sample(docs, ratings, F.col("grade").cast("int"), most=most), top)

    @F.pandas_udf("expected_grade double, wanted_chance double")
    def graded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        linear = text_scorer(weights)
        for batch in texts:
            score = np.array([linear(t) for t in batch], float)
            better = sigmoid(score[:, None] - thresholds[None, :])
            yield pd.DataFrame({"expected_grade": better.sum(axis=1), "wanted_chance": better[:, wanted - 1]})

    return docs.select("doc_id", graded("text").alias("graded")).select("doc_id", "graded.*")


def rating(quality: Column, toxic: Column) -> Column:
    """0 for poor texts, 1 for good ones with toxic language, 2 for good ones without."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality == 1, 2)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of all ``documents``, and whether each is kept: likely not poor."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    ratings = labels.select("doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade"))
    graded = grade_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ratings, top=2, wanted=WANTED_GRADE)
    return graded.withColumn("kept", F.col("wanted_chance") >= LEAST_CHANCE)
