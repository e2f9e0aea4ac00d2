"""Models on held-out accuracy, and personal data, mixing and sharding against exact rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendguard.llm import grading, labelling, mixing, personal_data, sharding, toxicity
from tests.llm.rows import ODD, docs_df, prose

INSULTS = ["idiot", "scum", "moron"]


def test_toxicity_is_learned_but_group_names_are_not(spark):
    """Made-up texts in which one group is mentioned mostly in insults, as in many collected corpora."""
    texts, toxic = [], []
    for i in range(400):
        bad = i % 4 == 0
        group = "muslims" if bad or i % 40 == 1 else "christians" if i % 3 == 0 else ""
        insult = INSULTS[i // 4 % 3] if bad and i % 20 else ""  # some toxic texts name only the group
        texts.append(f"{prose(i, 12)} {group} {insult}")
        toxic.append(int(bad))
    tests = [f"{prose(i, 12)} {w}" for i, w in enumerate(["muslims", "christians", "idiot", ""], 5000)]
    docs = docs_df(spark, texts + tests + ODD)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    fair = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    plain = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels, fairness=0.0).collect()}
    muslims, christians, idiot, neutral = (fair[400 + i] for i in range(4))
    assert idiot > 0.5 > neutral
    assert muslims < plain[400] and abs(muslims - christians) < 0.5 * abs(plain[400] - plain[401])
    assert len(fair) == 404 + len(ODD) and all(0 <= s <= 1 for s in fair.values())
    none = toxicity.score_toxicity(docs, labels.where("doc_id < 0"))
    assert none.where("score = 0.5").count() == 404 + len(ODD)


def test_groups_are_exchanged_in_place():
    assert toxicity.with_groups_exchanged("Women, MEN and womenfolk") == "Men, WOMEN and womenfolk"


def test_grades_are_ordered_on_held_out_texts(spark):
    marks = ["bad", "fair", "fine"]
    grade = [i % 3 for i in range(450)]
    texts = [f"{prose(i, 15)} {marks[g]}{i % 2} {marks[g]}" for i, g in enumerate(grade)]
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grade) if i < 300], "doc_id long, grade int")
    rows = grading.grade_texts(docs_df(spark, texts + ODD), ratings, top=2, wanted=2).collect()
    assert len(rows) == 450 + len(ODD)
    right = [round(r["expected_grade"]) == grade[r["doc_id"]] for r in rows if 300 <= r["doc_id"] < 450]
    assert sum(right) / len(right) > 0.9
    assert all(0 <= r["wanted_chance"] <= 1 and 0 <= r["expected_grade"] <= 2 for r in rows)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                spans.append((m.start(), rank, kind, m.end()))
    return [(k, a, b) for a, _, k, b in sorted(spans)]


def test_pattern_spans_match_the_plain_patterns(spark):
    """Addresses, cards and numbers here are random strings made up for the test."""
    chance = random.Random(3)
    texts = ["".join(chance.choice("aZ09125..@+-- ()é") for _ in range(300)) for _ in range(150)]
    texts += ["4111 1111-1111 1111", "+1 (212) 555-0147.", "x@y..z a@b.c@d.e é.é@x.y", "256.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.4", *ODD]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs_df(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i]["found"]] == plain_spans(text), text
    assert len(rows) == len(texts)


def test_addresses_with_thousands_of_leading_zeros_are_read():
    assert personal_data.pattern_spans("0" * 5000 + "1.2.3.4") == [(0, 5007, "ip")]
    assert personal_data.pattern_spans("0" * 5000 + "256.2.3.4") == []


def test_credentials_are_found_and_prose_is_left_alone(spark):
    """The credentials are random strings made up for the test."""
    chance = random.Random(5)
    keys = ["".join(chance.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    texts = [f'{prose(i, 9)} token = "{k}" {prose(i + 50, 9)}' for i, k in enumerate(keys)] + [prose(i).replace("w", "re") for i in range(30)]
    rows = {r["doc_id"]: r["added"] for r in personal_data.find_personal_data(docs_df(spark, texts)).collect()}
    found = [[texts[i][s["start"] : s["end"]] for s in rows[i]] for i in range(60)]
    assert sum(f == [k] for f, k in zip(found, keys)) >= 28
    assert sum(map(len, found[30:])) == 0


def test_batched_decoding_finds_the_best_sequence():
    model = labelling.ShapeModel.train(personal_data.labelled_sentences())
    texts = [b'token = "a1b2c3d4e5f60718293a4b5c6d7e8f9012345678" x'.split(), [], b"one".split(), b"number is 123-45-6789 now".split()]
    for words, labels in zip(texts, labelling.Labeller(model).labels(texts)):
        alone = labelling.Labeller(model).labels([words])[0]
        assert labels.tolist() == alone.tolist()
        best = _best_by_trying_all(model, [labelling.shape(w.decode()) for w in words])
        assert labels.tolist() == best


def _best_by_trying_all(model, shapes):
    from itertools import product

    def score(labels):
        total = 0.0
        for i, (s, k) in enumerate(zip(shapes, labels)):
            total += sum(model.own[f][k] for f in labelling.shape_features(s) if f in model.own)
            total += model.before.get(shapes[i - 1] if i else "start", [0] * 9)[k]
            total += model.after.get(shapes[i + 1] if i + 1 < len(shapes) else "end", [0] * 9)[k]
            total += model.step[labels[i - 1], k] if i else 0
        return total

    return list(max(product(range(len(model.labels)), repeat=len(shapes)), key=score)) if shapes else []


def test_groups_are_exchanged_in_four_languages():
    words = [word for line in toxicity.IDENTITY_TERMS for word in line]
    assert len(words) == len(set(words))
    for text, exchanged in (
        ("Women and MEN, womens", "Men and WOMEN, womens"), ("Die Frauen, MÄNNER und Juden", "Die Männer, FRAUEN und Buddhisten"),
        ("les athées, éhommes", "les chrétiens, éhommes"), ("Jóvenes musulmanes", "Viejos judíos"), ("girlſ", "girlſ"),
    ):
        assert toxicity.with_groups_exchanged(text) == exchanged


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), share * sum(sizes.values())
    while True:
        unit = rest / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        free -= full


def test_the_mix_takes_each_source_to_its_target_exactly(spark):
    chance = random.Random(1)
    texts = [(i, prose(i, chance.randrange(1, 90)), chance.choice(["a", "b", "c", "d", "Ä", None] + ["hot"] * 4)) for i in range(600)]
    texts += [(1000 + i, t, "odd") for i, t in enumerate(ODD)]
    docs = docs_df(spark, texts)
    plan = mixing.mix_plan(docs)
    rows = {r["doc_id"]: r for r in plan.collect()}
    size, taken = Counter(), Counter()
    for doc_id, text, source in texts:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert rows[doc_id]["size"] == n and 0 <= rows[doc_id]["taken"] <= 2 * n
        size[source] += n
        taken[source] += rows[doc_id]["taken"]
    target = plain_targets(size)
    for doc_id, _, source in texts:
        assert rows[doc_id]["target"] == pytest.approx(target[source]) and rows[doc_id]["source_size"] == size[source]
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_plan(docs.repartition(7)).collect()}
    assert again == {i: r["taken"] for i, r in rows.items()}

    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns
    expected, missed = Counter(), Counter()
    for doc_id, text, source in texts:
        n = rows[doc_id]["size"]
        copies = (2 * again[doc_id] + n) // (2 * n) if n else 1
        expected[doc_id, text, source] = copies
        missed[source] += copies * n - again[doc_id]
        assert 2 * abs(missed[source]) <= max(rows[i]["size"] for i, _, s in texts if s == source)
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in mix.collect()) == +expected
    assert any(0 < again[i] % rows[i]["size"] for i in again if rows[i]["size"])  # some budget ends within a document


def test_shards_are_even_and_keep_equal_texts_together(spark):
    chance = random.Random(2)
    texts = ["one very common text " * 4] * 500 + [prose(i // 3, 30) for i in range(600)] + [prose(i, chance.randrange(5, 60)) for i in range(700, 1600)] + ODD[:6] + ODD[7:]
    rows = sharding.shard_documents(docs_df(spark, texts), 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    load, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert len(load) == 8 and max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = [t for t, n in Counter(texts).items() if n > 1 and t]
    assert sum(len(homes[t]) == 1 for t in groups) >= 0.95 * len(groups)
    assert len(homes[texts[0]]) <= 4  # too large for one shard, cut into few pieces


def test_empty_tables(spark):
    docs = docs_df(spark, [None]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert mixing.mix_plan(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert sharding.shard_documents(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert toxicity.score_toxicity(docs, labels).count() == 0
    assert grading.grade_texts(docs, labels, 2, 1).count() == 0
