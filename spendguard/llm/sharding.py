"""Sharding linked documents together: balanced label propagation.

Documents that share a link (here, the same text) should lie in the same shard, and shards
should hold equally many bytes. Documents start in random shards. In every round each linked
document looks at the shards of its neighbours and asks to move to the shard holding most of
them that still has room. Requests are summed per pair of shards, quotas are fitted to the
capacities, and a random part of each request as large as its quota moves. A group larger than
a shard fills one shard after another, so it is cut into few pieces. Documents without links
then fill the shards up to equal sizes.

What reaches the driver is one number per shard or pair of shards, and the sizes of the few
documents that are large against a shard.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendguard.llm.constants import constant_array
from spendguard.llm.storage import stored

MAX_ROUNDS = 40
SLACK = 0.98  # linked documents fill a shard to this part; the others even out the rest
LARGE = 256  # a document above 1/LARGE of a shard is placed by size
SMALL = 64  # a group below 1/SMALL of a shard fits wherever there is room
KEY_RANGES = 16384


def chance(key: Column, *salt: object) -> Column:
    """A number in [0, 1) that a hash of the key decides."""
    return F.pmod(F.xxhash64(key, *map(F.lit, salt)), F.lit(1 << 30)) / float(1 << 30)


def _quotas(wanted: dict[tuple[int, int], float], load: list[float], room: float) -> dict[tuple[int, int], float]:
    """The part of each requested flow that may move so that no shard ends above ``room``.

    Starts from everything and shrinks the inflow of overfull shards until all fit. Moving
    nothing always fits, and flows only shrink, so this settles.
    """
    part = dict.fromkeys(wanted, 1.0)
    for _ in range(200):
        fits = True
        for k in range(len(load)):
            inflow = sum(part[f] * v for f, v in wanted.items() if f[1] == k)
            outflow = sum(part[f] * v for f, v in wanted.items() if f[0] == k)
            if inflow > 0 and load[k] + inflow - outflow > room * 1.001:
                fits = False
                scale = max(0.0, room - load[k] + outflow) / inflow
                for f in wanted:
                    if f[1] == k:
                        part[f] *= scale
        if fits:
            break
    return part


def _propagated(linked: DataFrame, n_shards: int, room: float) -> DataFrame:
    """Moves linked documents towards their neighbours. Keeps the columns; ``shard`` changes."""
    before: dict[tuple[int, int], float] = {}
    for step in range(MAX_ROUNDS):
        held = stored(linked.groupBy("link", "shard").agg(F.sum("size").alias("bytes")), "shard-votes")
        load = [0.0] * n_shards
        for row in held.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():  # one row per shard
            load[row["shard"]] = float(row["bytes"])
        has_room = [k for k in range(n_shards) if load[k] < room * 0.995]
        vote = F.struct("bytes", F.xxhash64("link", "shard").alias("tie"), "shard")
        votes = held.select("link", vote.alias("own")).groupBy("link").agg(F.collect_list("own").alias("votes"))
        # A shard with more of the group is better. A small group whose best shard is full leaves
        # it for the best one with room, as one more move then unites it.
        is_open = lambda shard: F.array_contains(constant_array(has_room, "int"), shard)
        small = F.aggregate("votes", F.lit(0).cast("long"), lambda total, v: total + v["bytes"]) <= room / SMALL
        leaves = small & ~is_open(F.array_max("votes")["shard"])
        better = F.array_max(
            F.filter("votes", lambda v: is_open(v["shard"]) & ((v > F.col("own")) | (leaves & (v["shard"] != F.col("own.shard")))))
        )
        moves = stored(
            votes.where(F.size("votes") > 1)
            .select("link", "votes", F.explode("votes").alias("own"))
            .select("link", F.col("own.shard").alias("shard"), F.col("own.bytes").alias("bytes"), better["shard"].alias("to"))
            .where(F.col("to").isNotNull()),
            "shard-moves",
        )
        flows = moves.groupBy("shard", "to").agg(F.sum("bytes").alias("bytes")).collect()  # one row per pair of shards
        wanted = {(r["shard"], r["to"]): float(r["bytes"]) for r in flows}
        part = _quotas(wanted, load, room)
        moving = sum(part[f] * v for f, v in wanted.items())
        if moving <= 1e-4 * sum(load) or wanted == before:  # the same requests again: nothing gets nearer
            break
        before = wanted
        table = [part.get((a, b), 0.0) for a in range(n_shards) for b in range(n_shards)]
        quota = F.element_at(constant_array(table, "double"), F.col("shard") * n_shards + F.col("to") + 1)
        targets = moves.select("link", "shard", "to", quota.alias("quota"))
        goes = F.col("to").isNotNull() & (chance(F.col("doc_id"), step) < F.col("quota"))
        linked = stored(
            linked.join(targets, ["link", "shard"], "left")
            .withColumn("shard", F.when(goes, F.col("to")).otherwise(F.col("shard")))
            .select(*linked.columns),
            "shard-linked",
        )
    else:
        warnings.warn(f"some linked documents still change shards after {MAX_ROUNDS} rounds", stacklevel=2)
    return linked


def _levels(load: list[float], rest: float) -> list[float]:
    """How much of ``rest`` each shard takes so that the fullest end as low as possible."""
    order = sorted(load)
    level, used = order[0], 0.0
    for i, low in enumerate(order):
        used += low
        level = (used + rest) / (i + 1)
        if i + 1 == len(order) or level <= order[i + 1]:
            break
    return [max(0.0, level - x) for x in load]


def _filled(free: DataFrame, n_shards: int, load: list[float], average: float) -> DataFrame:
    """Gives documents that are bound to no shard the places that even out the shards."""
    # Fewer than n_shards * LARGE documents can be this large. The largest goes to the emptiest shard.
    is_large = F.col("size") > average / LARGE
    by_size = Window.orderBy(F.col("size").desc(), "doc_id")
    large = free.where(is_large).withColumn("rank", F.row_number().over(by_size))
    places = []
    for row in free.where(is_large).select("size").orderBy(F.col("size").desc()).collect():
        k = min(range(n_shards), key=load.__getitem__)
        load[k] += row["size"]
        places.append(k)
    place = F.element_at(constant_array(places, "int"), F.col("rank"))
    large = large.withColumn("shard", place).drop("rank") if places else large.withColumn("shard", F.col("rank")).drop("rank")

    # The others are laid out in hash order and cut where prefix sums of bytes reach the room left.
    small = free.where(~is_large).withColumn("at", F.xxhash64("doc_id", F.lit("fill")))
    small = small.withColumn("key_range", F.pmod("at", F.lit(KEY_RANGES)))
    before = Window.orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(small.groupBy("key_range").agg(F.sum("size").alias("bytes")), "shard-ranges")
    rest = float(ranges.agg(F.sum("bytes")).first()[0] or 0)
    starts = stored(ranges.select("key_range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")), "shard-starts")
    ends, end = [], 0.0
    for take in _levels(load, rest)[:-1]:
        end += take
        ends.append(end)
    inside = Window.partitionBy("key_range").orderBy("at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    shard = sum((F.when(F.col("middle") >= F.lit(e), 1).otherwise(0) for e in ends), F.lit(0))
    small = small.join(starts, "key_range").withColumn("middle", middle).withColumn("shard", shard)
    return large.select(*free.columns, "shard").unionByName(small.select(*free.columns, "shard"))


def _numbered(placed: DataFrame) -> DataFrame:
    """Adds ``slot``: each shard's documents numbered from 0 without gaps."""
    placed = placed.withColumn("key_range", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(KEY_RANGES // 16)).cast("int"))
    before = Window.partitionBy("shard").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "key_range").agg(F.count("*").alias("n"))
    starts = stored(counts.select("shard", "key_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "slot-starts")
    inside = Window.partitionBy("shard", "key_range").orderBy("doc_id", "size", "text_crc32")
    return placed.join(starts, ["shard", "key_range"]).withColumn("slot", F.col("start") + F.row_number().over(inside) - 1)


def shard_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Shards of near-equal bytes that keep equal texts together as far as sizes allow.

    Returns one row per row of ``docs``: doc_id, size (bytes of the text plus 1), text_crc32,
    law ('bytes'), shard, slot (place within the shard) and grown_shard (null: adding a shard
    means sharding anew). A null text has size 1 and no links. Repeated rows are linked to each
    other like any equal texts.
    """
    text = F.col("text")
    items = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("link"),
        ),
        "shard-items",
    )
    total = float(items.agg(F.sum("size")).first()[0] or 0)
    average = total / n_shards
    shared = items.where(F.col("link").isNotNull()).groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    shared = stored(shared, "shard-links")  # a plain table on one side lets Spark split a link that very many documents share
    marked = stored(items.join(shared.withColumn("linked", F.lit(True)), "link", "left"), "shard-marked")
    linked = stored(
        marked.where("linked").drop("linked").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")),
        "shard-linked",
    )
    linked = _propagated(linked, n_shards, average * SLACK)

    # Where random moves overshot a shard's size, a random part of its linked documents leaves again.
    load = [0.0] * n_shards
    for row in linked.groupBy("shard").agg(F.sum("size").alias("bytes")).collect():  # one row per shard
        load[row["shard"]] = float(row["bytes"])
    excess = [max(0.0, 1 - average / x) if x else 0.0 for x in load]
    leaves = chance(F.col("doc_id"), "leave") < F.element_at(constant_array(excess, "double"), F.col("shard") + 1)
    if any(excess):
        linked = stored(linked.withColumn("leaves", leaves), "shard-trimmed")
        stays, free = linked.where("not leaves").drop("leaves"), linked.where("leaves").drop("leaves", "shard")
        load = [0.0] * n_shards
        for row in stays.groupBy("shard").agg(F.sum("size").alias("bytes")).collect():
            load[row["shard"]] = float(row["bytes"])
        free = free.unionByName(marked.where("linked is null").drop("linked"))
    else:
        stays, free = linked, marked.where("linked is null").drop("linked")
    placed = stored(stays.unionByName(_filled(free, n_shards, load, average)), "shard-placed")
    return _numbered(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
