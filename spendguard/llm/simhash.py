"""SimHash near-duplicates by generalised pigeonhole search.

Two fingerprints that differ in at most t bits, cut into parts with limits t_i where the sum of
(t_i + 1) is t + 1, agree in at least one part to within that part's limit. So it suffices to
look up, part by part, the fingerprints that agree so far, and to verify those. Bits that vary
together are put into one part, because the more evenly each part's values spread, the fewer
wrong candidates it gives. Dynamic programming chooses the limits with the least expected work:
few wide parts with wide limits for very large corpora, more parts with exact look-ups for
smaller ones.

Equal fingerprints are merged first. A look-up bucket is verified inside one task and yields
at most one link per member, never all its pairs. The few buckets too large for a task are
resolved exactly by another key, which no more than 65 fingerprints can share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.components import connected_components
from spendguard.llm.constants import constant_array
from spendguard.llm.storage import stored
from spendguard.llm.words import split_words

BITS = 64
SEED = 42
BUCKET_LIMIT = 20_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased, repeats included; 0 without words."""
    words = [w.lower() for w in split_words(text)]
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[width - 1 :].tolist())), np.uint64, n
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> Column:
    """The fingerprint of column ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return of(docs["text"])


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many both are set (64 x 64)."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy(np.int64).view(np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            bits = bits.astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        if n:
            yield pd.DataFrame({"pair": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = prints.select("print").mapInPandas(partial, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for row in rows:  # 4,097 rows whatever the input
        flat[row["pair"]] = row["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """Cuts the bits into m parts of near-equal width, each grown from bits that vary together."""
    share = both / max(n, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    left, parts = set(range(BITS)), []
    for i in range(m):
        width = len(left) // (m - i)
        part = [max(left, key=lambda b: (spread[b], -b))]
        left.discard(part[0])
        while len(part) < width:
            part.append(max(left, key=lambda b: (correlation[b, part].sum(), -b)))
            left.discard(part[-1])
        parts.append(sorted(part))
    return parts


def choose_limits(n: int, both: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest limits per part (-1: not looked up) whose sum of (limit + 1) is distance + 1.

    The work of a part is its look-ups, one per way to leave out as many bits as the limit
    allows, plus the candidates expected to agree in the bits that remain.
    """
    ones = np.diag(both) / max(n, 1)
    agree = ones**2 + (1 - ones) ** 2
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        chance = float(np.prod(agree[part]))
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in best.items():
            for limit in range(-1, distance - used + 1):
                ways = comb(len(part), limit) if limit >= 0 else 0
                freed = chance / float(np.mean(agree[part])) ** max(limit, 0)
                total = cost + ways * n * (50 + n * freed / 2)
                now = used + limit + 1
                if now not in step or total < step[now][0]:
                    step[now] = (total, [*limits, limit])
        best = step
    return best[distance + 1]


def look_up_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """The bit masks under which fingerprints are looked up; close ones agree under one of them."""
    n, cheapest = max(n, 1), None
    for m in range(1, distance + 2):
        parts = correlated_parts(n, both, m)
        cost, limits = choose_limits(n, both, parts, distance)
        if cheapest is None or cost < cheapest[0]:
            cheapest = (cost, parts, limits)
    _, parts, limits = cheapest
    masks = []
    for part, limit in zip(parts, limits):
        for free in combinations(part, limit) if limit >= 0 else ():
            masks.append(sum(1 << (BITS - 1 - b) for b in part if b not in free))
    return masks


def verified_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly those fingerprints which chains of close ones connect.

    Compares every member with the others in blocks and joins only groups not joined yet.
    """
    x = np.unique(prints.astype(np.int64)).view(np.uint64)
    group, links = np.arange(len(x)), []
    for i in range(len(x) - 1):
        near = np.flatnonzero(np.bitwise_count(x[i + 1 :] ^ x[i]) <= distance) + i + 1
        for g in np.unique(group[near]):
            if g != group[i]:
                j = near[group[near] == g][0]
                links.append((int(x[i].astype(np.int64)), int(x[j].astype(np.int64))))
                group[group == g] = group[i]
    return links


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_links(prints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links a, b that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` holds distinct values in column print.
    """
    masks = look_up_masks(*_bit_statistics(prints), distance)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("value")) for i, m in enumerate(masks)]))
    keyed = prints.select("print", keys.alias("key")).select("print", "key.mask", "key.value")
    sizes = stored(keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1"), "simhash-buckets")
    shared = keyed.join(sizes, ["mask", "value"])

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in verified_links(np.asarray(x), distance)] for x in buckets])

    found = (
        shared.where(F.col("n") <= bucket_limit)
        .groupBy("mask", "value")
        .agg(F.collect_list("print").alias("prints"))
        .select(F.explode(links("prints")).alias("link"))
        .select("link.a", "link.b")
    )
    if sizes.where(F.col("n") > bucket_limit).isEmpty():
        return found
    return found.unionByName(_links_by_centre(shared.where(F.col("n") > bucket_limit).select("print").distinct(), distance))


def _links_by_centre(prints: DataFrame, distance: int) -> DataFrame:
    """Exact links without buckets: close fingerprints share a value halfway between them.

    Each fingerprint lists all values up to half the distance away (rounded up). At an even
    distance all that list one value are close to each other, and linking them to the smallest
    suffices. At an odd distance one side lists one bit more, and candidates are verified.
    """
    flips = lambda most: [0] + [_signed(sum(1 << b for b in c)) for k in range(1, most + 1) for c in combinations(range(BITS), k)]
    around = lambda most: prints.select("print", F.explode(constant_array(flips(most), "bigint")).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("centre")
    )
    if distance % 2 == 0:
        near = around(distance // 2)
        low = near.groupBy("centre").agg(F.min("print").alias("low"), F.count("*").alias("n")).where("n > 1")
        return near.join(low, "centre").where("print <> low").select(F.col("print").alias("a"), F.col("low").alias("b"))
    far = around(distance // 2 + 1).select(F.col("print").alias("other"), "centre")
    return around(distance // 2).join(far, "centre").where("print < other").select(F.col("print").alias("a"), F.col("other").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Groups documents whose fingerprints are linked by chains of at most ``distance`` bits.

    Returns one row per row of ``docs``: doc_id, print (fingerprint as a signed integer) and
    component_id, the smallest doc_id of the group. Texts without words (null, empty, blank)
    have fingerprint 0 and are linked like any others. Repeated rows fall into one group.
    """
    printed = stored(docs.select("doc_id", fingerprints(docs, shingle).alias("print")), "simhash-prints")
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    parts = connected_components(close_links(distinct.select("print"), distance, bucket_limit))
    member = distinct.join(parts.select(F.col("node").alias("print"), "component"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    member = stored(member, "simhash-members")
    group = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(member.join(group, "component").select("print", "component_id"), "simhash-labels")
    return printed.join(labels, "print").select("doc_id", "print", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "simhash-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def hexadecimal(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: shingles of 3 words, at most 2 differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, distance=2)
    return groups.select("doc_id", hexadecimal(F.col("print")).alias("fingerprint"), "component_id")
