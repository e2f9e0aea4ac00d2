"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents in which some measure is too high. The cutoffs are the strictest ones
that labelled documents show to be safe: in every stratum, an exact binomial test must rule out
that all rules together reject more than ``max_loss`` of the good documents. The cutoffs of all
measures form one sequence from mild to strict. Each is tested together with those accepted before
it, and testing many costs nothing as long as none fails. A failure stops its measure only; the
others go on with a smaller error. A stratum with too few labels proves nothing, and there the
rules reject nothing: one stratum alone needs about 310 good documents, four need about 450 each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.storage import stored
from spendguard.llm.words import SPACES, covered, split_words, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_marks long"

#: Measures that rules bound from above, and the cutoffs tried, from the mildest.
MEASURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capital_letters": "try_divide(n_capitals, word_chars)",
    "marks_per_word": "try_divide(n_marks, n_words)",
}
CUTOFFS = (2.0, 1.5, 1.0, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05)
#: The order of testing: symbols first, as they tell junk from prose best, then the other measures side by side.
SEQUENCE = sorted(((name, c) for c in CUTOFFS for name in MEASURES), key=lambda step: step[0] != "symbols_per_word")
MAX_LOSS = 0.01
ERROR = 0.05


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATS`` for one whole text; zeros for null."""
    words = split_words(text)
    n = len(words)
    if not n:
        return (0,) * 8
    spaces = sum(map(text.count, SPACES))
    seen: set[str] = set()
    lines = duplicates = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            lines += 1
            duplicates += line in seen
            seen.add(line)
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = int(covered(np.flatnonzero(times[which] > 1), REPEAT_WINDOW, n).sum())
    letters = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    capitals = int(((letters >= 65) & (letters <= 90)).sum())
    return n, len(text) - spaces, sum(map(text.count, SYMBOLS)), duplicates, repeated, lines, capitals, text.count("!") + text.count("?")


def with_stats(docs: DataFrame, name: str = "stats") -> DataFrame:
    """Adds a struct column with the counts of each text."""

    @F.pandas_udf(STATS)
    def stats(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in STATS.split(", ")]
        for batch in texts:
            yield pd.DataFrame([text_stats(t) for t in batch], columns=names, dtype=np.int64)

    return docs.withColumn(name, stats(docs["text"]))


def base_failed() -> Column:
    """The fixed rules: too short, or over a fifth of the words in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n trials of chance p."""
    if k >= n:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total, i = 0.0, k
    if k > n * p:  # sum the smaller tail
        i, term = k + 1, term * (n - k) / (k + 1) * p / (1 - p)
        while i <= n and term > total * 1e-17:
            total, term, i = total + term, term * (n - i) / (i + 1) * p / (1 - p), i + 1
        return max(0.0, 1 - total)
    while i >= 0 and term > total * 1e-17:
        total, term, i = total + term, term * i / (n - i + 1) * (1 - p) / p, i - 1
    return min(1.0, total)


def proven_cutoffs(exceeded: dict[str, np.ndarray], times: np.ndarray, max_loss: float, error: float) -> dict[str, float]:
    """The strictest cutoff per measure such that all together are proven to lose at most ``max_loss``.

    ``exceeded`` has, per measure, the mildest cutoff that good documents exceed (0: none), and
    ``times`` how many documents are alike in that. A first pass stops each measure at an equal part
    of the loss, so that none takes the room of the others; a second pass gives out what is left.

    What is tested after a stop depends on where it happened, which is one of ``places``. Dividing
    the error by ten times as many keeps the sum over all places, and over any number of stops,
    below 10/9 of the first error.
    """
    error *= 0.9
    places = 2 * len(SEQUENCE)
    n = int(times.sum())
    cutoffs: dict[str, float] = {}
    rejected = np.zeros(len(times), bool)
    for part in (max_loss / len(MEASURES), max_loss):
        stopped: set[str] = set()
        for name, cutoff in SEQUENCE:
            if name in stopped or cutoff >= cutoffs.get(name, np.inf):
                continue
            alone = exceeded[name] >= cutoff
            if times[alone].sum() <= part * n and at_most(int(times[rejected | alone].sum()), n, max_loss) <= error:
                cutoffs[name], rejected = cutoff, rejected | alone
            else:
                stopped.add(name)
                error /= 10 * places
    return cutoffs


def safe_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = MAX_LOSS, error: float = ERROR
) -> dict[str, dict[str | None, float]]:
    """For each measure and stratum the strictest proven cutoff.

    ``measured`` has doc_id, the stratum column and the counts; ``labels`` has doc_id and quality
    (1: good). Only counts per stratum and cutoffs exceeded reach the driver. The error is shared
    among the strata that have enough labels to prove anything with their share.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    exceeded = [F.coalesce(*[F.when(F.expr(m) > c, F.lit(c)) for c in CUTOFFS], F.lit(0.0)).alias(name) for name, m in MEASURES.items()]
    rows = measured.where(~base_failed()).join(good, "doc_id", "left_semi").groupBy(stratum, *exceeded).agg(F.count("*").alias("good")).collect()
    strata = defaultdict(list)
    for row in rows:
        strata[row[stratum]].append(row)
    least_error = [(1 - max_loss) ** sum(row["good"] for row in alike) for alike in strata.values()]
    shares = next(n for n in count(1) if sum(least <= 0.9 * error / n for least in least_error) <= n)
    found: dict[str, dict[str | None, float]] = {name: {} for name in MEASURES}
    for value, alike in strata.items():
        columns = {name: np.array([row[name] for row in alike]) for name in MEASURES}
        for name, cutoff in proven_cutoffs(columns, np.array([row["good"] for row in alike]), max_loss, error / shares).items():
            found[name][value] = cutoff
    return found


def passes(cutoffs: dict[str, dict[str | None, float]], stratum: Column) -> Column:
    """Whether a document (with its counts as columns) stays within its stratum's cutoffs."""
    ok = F.lit(True)
    for name, by_stratum in cutoffs.items():
        limit = F.lit(None).cast("double")
        for value, cutoff in by_stratum.items():
            limit = F.when(stratum.eqNullSafe(F.lit(value)), F.lit(cutoff)).otherwise(limit)
        ok = ok & ~F.coalesce(F.expr(MEASURES[name]) > limit, F.lit(False))
    return ok


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts and verdict: doc_id, the counts, base_failed and kept.

    One row per row of ``docs``. Null, empty and blank texts have no words and fail the fixed
    rules. Documents without a language are a stratum of their own.
    """
    measured = stored(with_stats(docs.select("doc_id", "lang", "text")).select("doc_id", "lang", "stats.*"), "quality-stats")
    cutoffs = safe_cutoffs(measured, labels)
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passes(cutoffs, F.col("lang")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns unchanged.

    Every text is measured once. The documents are stored with their counts, as the cutoffs are known
    only when all labelled ones are measured.
    """
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"])
    measured = stored(with_stats(row).select("row", "stats.*"), "quality-measured")
    cutoffs = safe_cutoffs(measured.select("row.doc_id", "row.lang", *measured.columns[1:]), labels)
    return measured.where(~base_failed() & passes(cutoffs, F.col("row.lang"))).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for all ``documents``, with cutoffs proven on ``labels``."""
    judged = judged_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
