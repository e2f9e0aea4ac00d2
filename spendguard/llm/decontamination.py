"""Finding benchmark items in a corpus, also slightly altered ones.

An item cut into one piece more than the edits allowed has at least one piece left untouched by
any such alteration. All pieces are searched for at once (Aho-Corasick), and only around a piece
that occurs is the item compared with the text, by Myers' bit-parallel edit distance. The edits
allowed grow with the item. One too short for any edit must stand there as whole words.

A single word proves nothing in running text, so an item of one word counts only as the whole text.

The benchmark is the query set. It is sent to the tasks in blocks of bounded size, one after the
other, and every block is matched against all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.storage import stored

ERROR_RATE = 0.05  # edits allowed per character of an item
LEAST_WORDS = 2  # fewer count only as the whole text
LONG_WORD = 15  # letters; longer words count several times
BLOCK_CHARS = 1_000_000


def plain(text: str | None) -> str:
    """Lower case, with one space between words."""
    return b" ".join(text.lower().encode("utf-8", "replace").split()).decode() if text else ""


#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def n_words(item: str) -> int:
    """How many words an item has; where no spaces part them, two characters count as one."""
    unspaced = len(UNSPACED.findall(item))
    return unspaced // 2 + sum(-(-len(w) // LONG_WORD) for w in re.findall(r"\w+", UNSPACED.sub(" ", item)))


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether no word goes on beyond either end of the part."""
    within = lambda at: 0 < at < len(text) and text[at - 1 : at + 1].isalnum() and not UNSPACED.search(text[at - 1 : at + 1])
    return not within(start) and not within(stop)


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in edits + 1 pieces of near-equal length, each with its place."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between the item and any part of the text, and where that part ends."""
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    more, less, edits = full, 0, len(item)
    best = (edits, 0)
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (full & ~(across | more)), more & across
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        along = same | less
        more, less = down | (full & ~(along | up)), up & along
        if edits < best[0]:
            best = (edits, at)
    return best


def item_finder(items: list[tuple[int, str]], error_rate: float) -> Callable[[str | None], list[tuple[int, int, int]]]:
    """A function from a text to the items in it: item_id, number of the first word, edits."""
    search, alone = ahocorasick.Automaton(), defaultdict(list)
    edits_allowed = [int(len(item) * error_rate) for _, item in items]
    for number, (_, item) in enumerate(items):
        if n_words(item) < LEAST_WORDS:
            alone[item].append(number)
            continue
        for place, piece in pieces(item, edits_allowed[number]):
            search.add_word(piece, (*search.get(piece, ()), (number, place + len(piece))))
    if len(search):
        search.make_automaton()

    def find(text: str | None) -> list[tuple[int, int, int]]:
        written = plain(text)
        found: dict[int, tuple[int, int]] = {number: (0, 0) for number in alone.get(written, ())}  # by item: edits, start
        tried: set[tuple[int, int]] = set()
        for end, hits in search.iter(written) if written and len(search) else ():
            for number, piece_end in hits:
                item = items[number][1]
                edits = edits_allowed[number]
                start = end + 1 - piece_end
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                if not edits and not whole_words(written, start, end + 1):
                    continue
                if start >= 0 and written.startswith(item, start):
                    found[number] = (0, start)
                    continue
                low = max(0, start - edits)
                distance, stop = nearest(item, written[low : start + len(item) + edits])
                if distance <= edits and distance < found.get(number, (edits + 1,))[0]:
                    found[number] = (distance, max(0, low + stop - len(item)))
        return [(items[n][0], written.count(" ", 0, start + 1), edits) for n, (edits, start) in sorted(found.items())]

    return find


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list[tuple[int, str]], bool]]:
    """The items in blocks of about ``block_chars`` characters, and whether there are several blocks."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + int(total) // block_chars
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).distinct().orderBy("item_id", "text").collect()
        yield [(r["item_id"], t) for r in rows if (t := plain(r["text"]))], n > 1


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every document and benchmark item it contains: doc_id, item_id, first_word and edits.

    Case and spacing do not count as edits. An item that occurs several times in a document is
    listed once, where it is closest. Items under ``SHORT`` characters are found only unaltered and
    as whole words. Null and empty texts and items match nothing. Repeated rows are listed repeatedly.
    """
    parts = []
    for items, several in _blocks(benchmark, block_chars):

        def matches(batches: Iterator[pd.DataFrame], items: list = items) -> Iterator[pd.DataFrame]:
            find = item_finder(items, error_rate)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) for hit in find(text)]
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "edits"]).astype({"doc_id": "Int64"})

        part = docs.select("doc_id", "text").mapInPandas(matches, "doc_id long, item_id long, first_word int, edits int")
        parts.append(stored(part, "benchmark-found") if several else part)  # a finished block leaves the driver
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def without_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with their columns unchanged."""
    for items, several in _blocks(benchmark, block_chars):
        free = docs.where(_free_of(docs["text"], items, error_rate))
        docs = stored(free, "benchmark-free") if several else free
    return docs


def _free_of(text: Column, items: list[tuple[int, str]], error_rate: float) -> Column:
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = item_finder(items, error_rate)
        for batch in batches:
            yield pd.Series(np.array([not find(t) for t in batch], bool))

    return clean(text)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``benchmark`` items found in ``documents``."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
