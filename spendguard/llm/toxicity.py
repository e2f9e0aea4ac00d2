"""Toxicity scores that do not depend on which group of people a text mentions.

A classifier trained on plain labels learns that mentions of some groups are toxic, because such
texts are over-represented among toxic ones. Here every labelled text that names a group is also
read with the group exchanged for another, and the fit is penalised for any change in score. The
words of insult keep their weight; the names of groups lose theirs.
"""

from __future__ import annotations

import re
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

#: Names of groups in English, German, French and Spanish; within a line each may stand for the next.
#: A word that two languages share stands in one line only.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"),
    ("africans", "europeans", "asians", "americans"),
    ("immigrants", "locals"),
    ("disabled", "able-bodied"),
    ("blind", "deaf"),
    ("old", "young"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("schwule", "lesbische", "heterosexuelle"),
    ("schwarze", "weiße", "asiatische"),
    ("schwarzen", "weißen", "asiatischen"),
    ("afrikaner", "europäer", "asiaten", "amerikaner"),
    ("einwanderer", "einheimische"),
    ("behinderte", "nichtbehinderte"),
    ("blinde", "gehörlose"),
    ("alte", "junge"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("homosexuels", "hétérosexuels", "bisexuels"),
    ("transgenre", "cisgenre"),
    ("noirs", "blancs"),
    ("africains", "européens", "asiatiques", "américains"),
    ("immigrés", "natifs"),
    ("handicapés", "valides"),
    ("aveugles", "sourds"),
    ("vieux", "jeunes"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("chicas", "chicos"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("homosexuales", "heterosexuales", "bisexuales"),
    ("transgénero", "cisgénero"),
    ("negros", "blancos"),
    ("africanos", "europeos", "asiáticos", "americanos"),
    ("inmigrantes", "nativos"),
    ("ciegos", "sordos"),
    ("viejos", "jóvenes"),
)
FAIRNESS = 10.0  # weight of the score change that exchanging groups causes
THRESHOLD = 0.3


def with_groups_exchanged(text: str) -> str:
    """The text with every group's name replaced by the next one of its kind, capitals kept."""
    following = {a: b for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1])}

    def other(found: re.Match) -> str:
        word = found[0]
        new = following.get(word.lower(), word)
        return new.upper() if word.isupper() else new.capitalize() if word[0].isupper() else new

    return re.sub(r"\b(" + "|".join(sorted(following, key=len, reverse=True)) + r")\b", other, text, flags=re.I)


def fit(sample: Sample, fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights per feature and the offset of a logistic model."""
    if not len(sample.label):
        return np.zeros(1 << FEATURE_BITS, np.float32), 0.0
    scale, n = informativeness(sample), len(sample.label)

    def gradient(at: np.ndarray) -> np.ndarray:
        weights = at[:-1] * scale
        error = sample.weight * (sigmoid(sample.texts.scores(weights) + at[-1]) - sample.label) / n
        change = fairness * sample.altered.scores(weights) / n
        slope = (sample.texts.spread(error) + sample.altered.spread(change)) * scale + PENALTY * at[:-1]
        return np.append(slope, error.sum())

    at = minimise(gradient, np.zeros((1 << FEATURE_BITS) + 1))
    return (at[:-1] * scale).astype(np.float32), float(at[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_PER_LABEL, fairness: float = FAIRNESS) -> DataFrame:
    """Scores every whole text between 0 and 1: doc_id and score.

    ``labels`` has doc_id and toxic (0 or 1); the model is fitted on at most ``most`` texts of
    each. One row per row of ``docs``. Texts without words (null, empty, blank) get the score of
    the model's offset, near the share of toxic texts; without any labels all scores are 0.5.
    """
    weights, offset = fit(labelled_sample(docs, labels, F.col("toxic").cast("int"), with_groups_exchanged, most), fairness)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        linear = text_scorer(weights)
        for batch in texts:
            yield pd.Series(sigmoid(np.array([linear(t) for t in batch], float) + offset))

    return docs.select("doc_id", score("text").alias("score"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from the labels of those not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
