"""Packing: token ids survive the round trip, sequences have no gaps, and few places stay empty."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendguard.llm import packing
from tests.llm.rows import ODD, docs_df, prose

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY_FILE)
pytestmark = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="needs the vocabulary in TOKENIZER_DIR")

TEXTS = [
    *ODD,
    *[prose(i, 5 + 37 * i % 900) for i in range(60)],
    "It's 2024: don't  mix TOKENS across spaces, été 北京天气。 \U0001f600!",
    "a <|endoftext|> inside, and one in<|startoftext|>side a word",
    "x" * 300,
]


@cache
def vocabulary():
    return Tokenizer.from_file(VOCABULARY)


def whole_ids(text):
    return [*vocabulary().encode(text or "", add_special_tokens=False).ids, 0]


def test_parts_give_the_ids_of_the_whole_text():
    with open(VOCABULARY, encoding="utf-8") as file:
        tokens = packing.PartTokens(file.read())
    chance = random.Random(5)
    signs = [*"aAzEéßÿ\u00aa\u00c9\u0301\u0338\u00d7\u0130\u03a3\u5317\u2014\u00bd019'.,!=<|>- \n\t\u00a0\u2003\x1c", "'s", "'LL", "e\u0301", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(chance.choices(signs, k=chance.randrange(14))) for _ in range(20_000)]
    tokens.MOST_BYTES, tokens.TOGETHER = 10_000, 2_000
    for text, ids in zip(texts, tokens.of(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole_ids(text)[:-1], repr(text)


def test_plain_words_of_many_texts_are_worked_out_together(monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as file:
        tokens = packing.PartTokens(file.read())
    asked, usual = [], tokens._ids
    monkeypatch.setattr(tokens, "_ids", lambda tokenizer, text: asked.append(text) or usual(tokenizer, text))
    texts = [f"(Été{'abcdefghij'[i % 10] * (i // 10)} \"word\", ends..." for i in range(2_000)]
    for text, ids in zip(texts, tokens.of(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole_ids(text)[:-1], repr(text)
    assert len(asked) < 10


def test_pieces_hold_the_ids_of_the_whole_text(spark):
    pieces = defaultdict(dict)
    for r in packing.token_pieces(docs_df(spark, TEXTS), VOCABULARY, capacity=128).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == 128 * r["piece"]
        pieces[r["doc_id"]][r["piece"]] = ids
    for i, text in enumerate(TEXTS):
        parts = [pieces[i][p] for p in range(len(pieces[i]))]
        assert sum(parts, []) == whole_ids(text)
        assert all(len(p) == 128 for p in parts[:-1])


def test_registered_columns_and_gapless_sequences(spark, tmp_path):
    docs = docs_df(spark, TEXTS)
    docs.unionByName(docs.where("doc_id = 20")).write.parquet(f"{tmp_path}/documents.parquet")
    placed = packing.packed_corpus(spark, str(tmp_path), os.path.dirname(VOCABULARY))
    assert placed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    sequences, seen = defaultdict(list), []
    for r in placed.collect():
        ids = whole_ids(TEXTS[r["doc_id"]])[r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] <= 2048 and r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        seen.append(r["doc_id"])
    assert sorted(set(seen)) == list(range(len(TEXTS))) and seen.count(20) == 2
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) <= total // 2048 + 2


def test_sequences_join_their_documents(spark):
    rows = packing.packed_sequences(docs_df(spark, TEXTS[:20]), VOCABULARY, capacity=64).collect()
    assert all(4 * r["length"] == len(r["ids"]) <= 256 for r in rows)
    assert sum(r["length"] for r in rows) == sum(len(whole_ids(t)) for t in TEXTS[:20])
    assert {d for r in rows for d in r["doc_ids"]} == set(range(20))


def test_a_piece_goes_where_least_space_is_left_and_the_fullest_closes_first():
    open_ = packing.OpenSequences(capacity=10, most=2, first_id=0)
    assert open_.place(6) == (0, 0)
    assert open_.place(7) == (1, 0)
    assert open_.place(3) == (1, 7)  # fills sequence 1
    assert open_.place(8) == (2, 0)
    assert open_.place(9) == (3, 0)  # closes sequence 2, which has 2 places left against 4
    assert open_.place(2) == (0, 6)


def test_an_empty_table_packs_into_nothing(spark):
    assert packing.packed(packing.token_pieces(docs_df(spark, []), VOCABULARY)).count() == 0
