"""Personal data in texts: fixed patterns, and a sequence model for what patterns miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The sequence
model adds credentials and identity numbers, whose forms vary too much for a pattern but whose
shape and surroundings give them away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.labelling import Labeller, ShapeModel
from spendguard.llm.words import WORD, split_words

KINDS = ("email", "ip", "card", "phone", "secret", "identity")
SPAN = "array<struct<kind:string,start:int,end:int>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Labelled sentences, made up for training. Marked words are credentials (s) or identity numbers (i).
TRAINING = """
api_key = {s:"9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"} was left in the file
token = {s:"a1b2c3d4e5f60718293a4b5c6d7e8f9012345678"} and more text follows here
the old secret: {s:c0ffee12deadbeef34567890abcdef1234567890} must be revoked today.
export TOKEN = {s:"0d1c2b3a49586776859403f2e1d0c9b8a7f6e5d4"}
set password = {s:"x7Kq9Lm2Zt4Rw8Yp"} before the next start.
login with key {s:AKq7XL2mN8vB4tR6wZ1y} and then log out again
Aerth on the token = {s:"f00dbabe77889900aabbccddeeff001122334455"} reth an oner
his number is {i:123-45-6789} as the form says.
Her insurance number, {i:987-65-4321}, was printed on the letter.
Please check {i:078-05-1120} against the list
passport {i:X12345678} expires in May
his passport is {i:K98765432} and hers {i:L23456789} too
the account {i:DE89370400440532013000} belongs to them
paid from {i:GB29NWBK60161331926819} on Monday.
Nothing personal is in this sentence, nor in the next one.
The meeting is on 12-05-2024 at 10:30 in room 204.
We sold 1,250 units for $3,400.50 in 2023 and 1,310 in 2024.
Call +1 (212) 555-0147 or write to ana.lopez@example.com now.
The card 4111111111111111 was declined, then 5500 0000 0000 0004 too.
The server 192.168.10.24 answers, and 10.0.0.1 does not.
heading | first | second | third | fourth | last |
WORDS!! IN!! CAPITALS!! WITH!! MARKS!! AND!! MORE.!!
word*** other$$$ signs%%% after&&& every### word*** again,%%%
See https://www.example.org/en/1234?page=2 for more (in English).
Café, über, señor and naïve are words; so is être.
x = 3 and y = 12 so the sum = 15
He said: "this is only a quotation" and left.
Version 2.10.3 fixes 14 errors; see chapter 5.
Copyright (c) 2024 by the authors. All rights reserved.
Thndor, anoner re-th ean. Ouha thion: in of the, erst.
"""


def labelled_sentences(marked: str = TRAINING) -> list[list[tuple[str, str]]]:
    """Sentences of (word, label) from lines in which marked words read {letter:word}."""
    names = {"s": "secret", "i": "identity"}
    sentences = []
    for line in marked.strip().splitlines():
        words = []
        for word in line.split():
            found = re.fullmatch(r"\{(\w):(.*)\}(\W*)", word)
            words.append((found[2] + found[3], names[found[1]]) if found else (word, ""))
        sentences.append(words)
    return sentences


def passes_luhn(digits: str) -> bool:
    """The check sum that payment card numbers satisfy."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans found by the fixed patterns: start, end, kind."""
    spans, free = [], 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            spans.append((start, found.end(), "email"))
            free = found.end()
    for found in _IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found[0].split("."))):
            spans.append((*found.span(), "ip"))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((*found.span(), "card"))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append((*found.span(), "phone"))
    return spans


def _model_spans(text: str, labels, names: list[str]) -> list[tuple[int, int, str]]:
    """Labelled words as spans, without the punctuation around them."""
    spans = []
    for found, label in zip(re.finditer(WORD, text), labels):
        if label:
            word = found[0]
            start = found.start() + len(word) - len(word.lstrip("\"'([{<=:,;"))
            end = found.end() - len(word) + len(word.rstrip("\"')]}>.,;:!?*$%&#|"))
            if start < end:
                spans.append((start, end, names[label]))
    return spans


def find_personal_data(docs: DataFrame, sentences: list[list[tuple[str, str]]] | None = None) -> DataFrame:
    """All personal data in whole texts: doc_id, found and added.

    ``found`` holds the spans of the fixed patterns and ``added`` those of the model, trained on
    ``sentences``, that overlap none of them. A span has kind, start and end in characters (end
    exclusive); spans are ordered by start, then kind. One row per row of ``docs``; null and empty
    texts have no spans.
    """
    model = ShapeModel.train(sentences or labelled_sentences())
    rank = {kind: i for i, kind in enumerate(KINDS)}

    @F.pandas_udf(f"found {SPAN}, added {SPAN}")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        listed = lambda spans: [{"kind": k, "start": a, "end": b} for a, b, k in sorted(spans, key=lambda s: (s[0], rank.get(s[2], 99)))]
        for batch in batches:
            rows = []
            for text, labels in zip(batch, labeller.labels([split_words(t) for t in batch])):
                found = pattern_spans(text) if text else []
                added = _model_spans(text, labels, model.labels) if labels.any() else []
                added = [s for s in added if not any(s[0] < b and a < s[1] for a, b, _ in found)]
                rows.append((listed(found), listed(added)))
            yield pd.DataFrame(rows, columns=["found", "added"])

    return docs.select("doc_id", spans("text").alias("spans")).select("doc_id", "spans.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts per pattern, and the spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    key = lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))
    everything = F.array_sort(F.transform(F.concat("found", "added"), key))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(number, KINDS[:4])
    return found.select("doc_id", *counts, F.sha2(written(F.col("found")), 256).alias("base_sha256"), written(everything).alias("spans"))
