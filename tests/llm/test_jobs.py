"""The jobs over stored tables: every column they return, against plain-Python versions.

One row of ``documents`` is stored twice. All texts, addresses and credentials are made up.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from spendguard.llm import decontamination, grading, mixing, personal_data, quality, sharding, simhash, substrings, toxicity, urls
from tests.llm.rows import ODD, docs_df, prose
from tests.llm.test_filters import WORDS, plain_fingerprint
from tests.llm.test_models import plain_spans, plain_targets

ITEM = prose(700, 30)
TEXTS = [
    *ODD,
    *(prose(i, 40) for i in range(60)),
    *(f"{prose(i, 12)} idiot scum" for i in range(100, 130)),
    prose(3, 40) + " " + prose(4, 40),
    f"{prose(800, 9)} {ITEM} {prose(801, 9)}",
    "é ann@mail.org, +1 212 555 0147; 10.0.0.1 4111-1111-1111-1111",
    'token = "a1b2c3d4e5f60718293a4b5c6d7e8f9012345678" of bob@x.y',
    "# same line\nsame line\n\nsame line <b>\n" + "over and over again " * 8,
]
TWICE = len(ODD) + 5
PAGES = [(1, "http://A.example.org/es/1?x", None), (2, "https://x.com/de/", ""), (3, None, None), (3, None, None), (4, "https://x.com/fr/2", "")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(TEXTS)]
    docs_df(spark, [*rows, rows[TWICE]]).write.parquet(f"{folder}/documents.parquet")
    toxic = [int("idiot" in (t or "")) for t in TEXTS]
    labels = [(i, 1 - t, t) for i, t in enumerate(toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows_of(df, columns):
    """All rows; each document once, but for the one stored twice."""
    assert df.columns[: len(columns.split())] == columns.split()
    rows = df.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([*range(len(TEXTS)), TWICE])
    return rows


def test_toxicity_columns(spark, corpus):
    rows = rows_of(toxicity.toxicity_scores(spark, corpus), "doc_id held_out score predicted")
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_sharding_columns(spark, corpus):
    rows = rows_of(sharding.shard_corpus(spark, corpus), "doc_id size text_crc32 law shard slot grown_shard")
    slots = defaultdict(list)
    for r in rows:
        text = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert (r["law"], r["grown_shard"]) == ("bytes", None) and 0 <= r["shard"] < 16
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_passage_columns(spark, corpus):
    rows = rows_of(substrings.deduplicated_passages(spark, corpus), "doc_id n_words n_removed kept_sha256")
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        expected[i] = (len(words), len(gone), sha256(kept.encode()).hexdigest())
    assert all(tuple(r)[1:4] == expected[r["doc_id"]] for r in rows)
    assert expected[len(ODD) + 90][1] == 80


def test_personal_data_columns(spark, corpus):
    rows = rows_of(personal_data.personal_data_spans(spark, corpus), "doc_id n_email n_ip n_card n_phone base_sha256 spans")
    added = 0
    for r in rows:
        base = plain_spans(TEXTS[r["doc_id"]])
        kinds = Counter(kind for kind, _, _ in base)
        assert tuple(r)[1:5] == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        written = [f"{k}:{a}:{b}" for k, a, b in base]
        assert r["base_sha256"] == sha256(",".join(written).encode()).hexdigest()
        spans = r["spans"].split(",") if r["spans"] else []
        assert [s for s in spans if s in written] == written
        assert [int(s.split(":")[1]) for s in spans] == sorted(int(s.split(":")[1]) for s in spans)
        added += len(spans) - len(written)
    assert added >= 1


def test_near_duplicate_columns(spark, corpus):
    prints = [plain_fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in range(5):
        group = [min(group[j] for j in range(len(TEXTS)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(TEXTS))]
    for r in rows_of(simhash.near_duplicates(spark, corpus), "doc_id fingerprint component_id"):
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", group[r["doc_id"]])


def test_quality_columns(spark, corpus):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    for r in rows_of(quality.quality_verdicts(spark, corpus), columns):
        text = TEXTS[r["doc_id"]] or ""
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert tuple(r)[1:6] == counts
        assert r["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_mixing_columns(spark, corpus):
    rows = rows_of(mixing.mix_sources(spark, corpus), "doc_id size source_size target taken")
    source = lambda i: f"s{i % 3}" if i % 5 else None
    total, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(WORDS.findall(TEXTS[r["doc_id"]] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        total[source(r["doc_id"])] += r["size"]
        taken[source(r["doc_id"])] += r["taken"]
    target = plain_targets(total)
    for r in rows:
        assert (r["source_size"], r["target"]) == (total[source(r["doc_id"])], pytest.approx(target[source(r["doc_id"])]))
    assert all(abs(taken[s] - target[s]) <= 1 for s in total)


def test_grade_columns(spark, corpus):
    for r in rows_of(grading.graded_documents(spark, corpus), "doc_id"):
        assert 0 <= r["expected_grade"] <= 2 and r["kept"] == (r["wanted_chance"] >= grading.LEAST_CHANCE)


def test_benchmark_items_in_stored_documents(spark, corpus):
    found = decontamination.contaminated_documents(spark, corpus).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in found] == [(len(ODD) + 91, 7, 9, 0)]


def test_page_columns(spark, corpus, tmp_path):
    judged = urls.url_verdicts(spark, corpus)
    assert judged.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(tuple(r)[:5] for r in judged.collect() if r["page_id"] != 3) == [
        (1, "a.example.org", "/es/1", "example.org/es/", "block"), (2, "x.com", "/de/", "com/de/", "block"), (4, "x.com", "/fr/2", "com/fr/", "allow")]
    assert [tuple(r)[1:5] for r in judged.where("page_id = 3").collect()] == [("", "", None, "allow")] * 2
    spark.read.parquet(f"{corpus}/pages.parquet").where("page_id < 0").write.parquet(f"{tmp_path}/pages.parquet")
    assert urls.url_verdicts(spark, str(tmp_path)).count() == 0
