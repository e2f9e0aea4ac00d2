"""Packing token sequences: bounded-space online best-fit.

Documents are cut into pieces no longer than a training sequence, and pieces are put together so
that few places stay empty. Each task keeps a fixed number of sequences open. A piece goes into the
open sequence with the least free space that still holds it. The free spaces in use are the set bits
of one integer, so that sequence is found by a shift and the lowest set bit. When no more may be
opened, the fullest open sequence closes first, as it is the least likely to take another piece.
Pieces arrive in small lots, longest first within each, which leaves the short ones to fill the gaps.

A task packs about ``TASK_TOKENS`` tokens whatever the size of the corpus, so the sequences left
open at its end are few against those it fills.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from spendguard.llm.storage import stored

CAPACITY = 2048
OPEN_SEQUENCES = 2048
LOT = 1000  # pieces that arrive together
TASK_TOKENS = 1 << 25
VOCABULARY_FILE = "word_bpe_49k.json"


_LETTER = rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])"
#: Parts of a text, ASCII letters lower-cased, whose ids don't depend on what stands around them. The
#: vocabulary keeps runs of letters, single digits and runs of other characters apart, so a text may be cut
#: around digits and after a letter that no accent follows. Other words stay whole.
PARTS = re.compile(rb"(?=\S)(?:[0-9]|[^a-z0-9\s]*+" + _LETTER + rb"*+(?![\x80-\xff])|\S+)")
LETTERS = re.compile(_LETTER + rb"+")
#: The usual word: letters, perhaps between punctuation. An apostrophe before letters may belong to them.
PLAIN_WORD = r"^(?P<before>[!-&(-/:-@\[-`{-~]*)(?P<letters>[a-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+)(?P<after>[!-/:-@\[-`{-~]*)$"
WORD_END = "</w>"
NOTHING = pa.scalar(b"", pa.large_binary())


class PartTokens:
    """Token ids of texts, as little-endian 32-bit integers, put together from those of their words.

    The vocabulary ignores case and white space and never joins tokens across ``PARTS``, so a text's
    ids are those of its parts one after another. Each different word is worked out once for many
    texts, the letters of all plain words in one go. Parts of other words and punctuation are
    remembered; that memory is emptied when it grows too large.
    """

    MOST_BYTES = 100_000_000
    TOGETHER = 6_000_000  # characters of the texts whose words are worked out in one go
    RUNS = 10_000  # of letters that the tokenizer takes at a time, as it needs much memory for each

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Letters alone need no other preparation than lower case.
        self.for_letters = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None, "added_tokens": []}))
        self.for_letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.bytes = 0

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _of_letters(self, runs: list[str]) -> pa.Array:
        """The ids of runs of letters. Every run ends with a token that marks the end of a word."""
        ids = np.concatenate([self._ids(self.for_letters, " ".join(some).lower()) for some in batched(runs, self.RUNS)] or [np.zeros(0, "<u4")])
        ends = np.concatenate([[0], 4 * np.flatnonzero(self.is_end[ids]) + 4])
        if len(ends) != len(runs) + 1:
            raise ValueError("the vocabulary doesn't close every word with one token")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _of_parts(self, words: pa.Array) -> pa.Array:
        """The ids of any words, part by part."""
        if self.bytes > self.MOST_BYTES:
            self.known, self.bytes = {}, 0
        split = [PARTS.findall(w) for w in words.cast(pa.large_binary()).to_pylist()]
        new = [p for p in set().union(*split) if p not in self.known]
        letters = [p for p in new if LETTERS.fullmatch(p)]
        self.known.update(zip(letters, self._of_letters([p.decode() for p in letters]).to_pylist()))
        for part in new:
            if part not in self.known:
                self.known[part] = self._ids(self.tokenizer, part.decode()).tobytes()
        self.bytes += 200 * len(new) + 5 * sum(map(len, new))
        return pa.array([b"".join(map(self.known.__getitem__, parts)) for parts in split], pa.large_binary())

    def _of_different(self, words: pa.Array) -> pa.Array:
        """The ids of words, ASCII letters lower-cased, each of which is given once."""
        plain = pc.extract_regex(words, PLAIN_WORD)
        before, letters, after = (c.dictionary_encode() for c in plain.flatten())
        inside = self._of_letters(letters.dictionary.to_pylist()).take(letters.indices)
        around = [self._of_parts(c.dictionary).take(c.indices) for c in (before, after)]
        ids = pc.binary_join_element_wise(around[0], inside, around[1], NOTHING)
        return pc.replace_with_mask(ids, plain.is_null(), self._of_parts(words.filter(plain.is_null())))

    def _of_some(self, texts: list[str]) -> Iterator[bytes]:
        whole = [any(s in t for s in self.special) for t in map(str.lower, texts)]  # may stand inside or across words
        plain = pa.array(["" if w else t for t, w in zip(texts, whole)], pa.large_string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        coded = words.values.dictionary_encode()
        ids = self._of_different(coded.dictionary).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), NOTHING)
        for text, w, found in zip(texts, whole, joined):
            yield self._ids(self.tokenizer, text).tobytes() if w else found.as_py()

    def of(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > self.TOGETHER:
                yield from self._of_some(some)
                some, size = [], 0
        yield from self._of_some(some)


@lru_cache(maxsize=1)
def part_tokens(tokenizer_json: str) -> PartTokens:
    """One for all tasks that a Python worker runs, as the vocabulary takes time and memory to load."""
    return PartTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before it), length and ids (binary,
    little-endian 32-bit integers). Only documents longer than ``capacity`` are cut, and only their
    last piece is shorter. Null, empty and blank texts are one piece that holds just ``end_id``.
    Repeated rows give repeated pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    shared, end, step = docs.sparkSession.sparkContext.broadcast(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.pandas_udf("array<binary>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = part_tokens(shared.value)
        for batch in texts:
            whole = [ids + end for ids in parts.of(batch)]
            yield pd.Series([[ids[at : at + step] for at in range(0, len(ids), step)] for ids in whole], dtype=object)

    cut = docs.select("doc_id", F.posexplode(pieces("text")).alias("piece", "ids"))
    return cut.select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"
    )


class OpenSequences:
    """The sequences of one task that still take pieces."""

    def __init__(self, capacity: int, most: int, first_id: int) -> None:
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.spaces = 0  # bit f is set while some open sequence has f places free
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def _take(self, space: int) -> int:
        same = self.by_space[space]
        sequence = same.pop()
        if not same:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and where in it the piece starts."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # closes the fullest
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def packed(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, which has doc_id, piece, length and any other columns.

    Pieces of one sequence follow each other without gaps from offset 0. Every length lies between 1
    and ``capacity``. Pieces arrive in the order of a hash, so reruns over the same stored table and
    settings give the same sequences.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    mixed = pieces.withColumn("arrival", F.xxhash64("doc_id", "piece", "length"))
    mixed = mixed.repartition(1 + int(tokens) // task_tokens, "arrival").sortWithinPartitions("arrival", "doc_id", "piece").drop("arrival")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            lengths, places = batch["length"].to_numpy(), np.empty((len(batch), 2), np.int64)
            for at in range(0, len(batch), LOT):
                for i in (at + np.argsort(-lengths[at : at + LOT], kind="stable")).tolist():
                    places[i] = sequences.place(int(lengths[i]))
            batch["sequence_id"], batch["offset"] = places.T
            yield batch

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return mixed.mapInPandas(place, T.StructType([*pieces.schema.fields, *added]))


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The training sequences themselves: sequence_id, length, ids (little-endian 32-bit) and doc_ids.

    No sequence holds more than ``capacity`` pieces, so none is a burden on the task that joins them.
    """
    placed = packed(stored(token_pieces(docs, tokenizer_file, capacity, end_id), "pack-pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (
        placed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select("sequence_id", "length", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
    )


def packed_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` lies in sequences of 2,048 tokens.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(stored(described, "pack-pieces"))
