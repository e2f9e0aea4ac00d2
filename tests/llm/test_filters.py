"""Quality rules, near-duplicates, passages, decontamination and URL filters against plain-Python versions."""

from __future__ import annotations

import re
from math import comb

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendguard.llm import decontamination, quality, simhash, substrings, urls
from spendguard.llm.components import connected_components
from tests.llm.rows import ODD, docs_df, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 300)]
    edges = spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(200, 300)}}


def plain_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_limit", [20_000, 3])
def test_near_duplicate_groups_match_comparing_all(spark, bucket_limit):
    base = [prose(i) for i in range(12)]
    near = [t + f" end{j}" for t in base[:6] for j in range(12)]
    texts = [*ODD, *base, *near]
    rows = by_id(simhash.near_duplicate_groups(docs_df(spark, texts), bucket_limit=bucket_limit))
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i]["print"] % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 8


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_by_centre_connect_exactly_the_close_ones(spark, distance):
    prints = [0, 0b1, 0b11, 0b1111, 1 << 40, (1 << 40) | 0b111111, -1]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    links = {frozenset((r["a"], r["b"])) for r in simhash._links_by_centre(df, distance).collect()}
    linked = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame([tuple(x) for x in links], "a long, b long")).collect()}
    group = {p: p for p in prints}
    for _ in prints:
        group = {p: min(group[q] for q in prints if ((p ^ q) % (1 << 64)).bit_count() <= distance) for p in prints}
    assert {p: linked.get(p, p) for p in prints} == group


def test_wider_parts_are_chosen_for_larger_corpora():
    both = np.full((64, 64), 0.25)
    np.fill_diagonal(both, 0.5)
    few, many = (len(simhash.look_up_masks(n, both * n, 2)) for n in (10**5, 10**10))
    assert few == 3 and many > 3


def test_one_document_of_each_near_duplicate_group_stays(spark):
    docs = docs_df(spark, [(4, "same words in this text", "a"), (2, "Same words in this text", "b"), (9, "quite another text is here", "a")])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 9]


def test_repeated_passages_match_a_scan_of_all_windows(spark):
    shared, loop = prose(1, 60), prose(2, 12)
    texts = [*ODD, shared, prose(3) + " " + shared + " " + prose(4), shared + " tail", " ".join([loop] * 6), prose(5, 19), prose(5, 19), prose(6, 20), prose(6, 20)]
    texts += [prose(7, 30) + " " + shared[:200] + " " + prose(8, 30), shared[100:] + "  \n " + prose(9, 10)]
    rows = by_id(substrings.remove_repeated_passages(docs_df(spark, texts)))
    seen = set()
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept_text"]) == (len(words), sum(gone), kept), i


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_benchmark_items_are_found_with_as_many_edits_as_allowed(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    allowed = int(len(item) * decontamination.ERROR_RATE)
    edited = item.replace("quick", "quack").replace("lazy", "laxy").replace("seven", "sevn")
    texts = [*ODD, f"before {item.upper()} after", edited.replace(" ", "\n "), edited.replace("fox", "f0x"), item[:40]]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "too short"), (7, item)], "item_id long, text string")
    for block_chars in (1_000_000, 40):
        found = decontamination.find_benchmark_items(docs_df(spark, texts), benchmark, block_chars=block_chars).collect()
        plain = [decontamination.plain(t) for t in texts]
        expected = {(i, 7, e) for i, t in enumerate(plain) if len(t) < 1000 and (e := plain_edits(item, t)) <= allowed}
        assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == expected
        assert len(expected) == 2
    assert [r["first_word"] for r in found if r["edits"] == 0] == [1]
    kept = decontamination.without_benchmark_items(docs_df(spark, texts), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _, _ in expected}


def test_one_rule_finds_benchmark_items_of_any_length(spark):
    texts = [
        "They asked: \"Who  wrote Emma?\" Then", "who wrote emmas? who wrote emm?", "in 1815", "in 18150, within 1815", "within 1815 or in\n1815.",
        "name the longest river thera", "他说北京天气怎么样然后走了。", "yes we can", " Yes\n", "say yes",
    ]
    items = [(1, "Who wrote Emma?"), (2, "in 1815"), (3, " "), (4, "name the longest river there"), (5, "北京天气怎么样"), (6, "Yes")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_df(spark, [*texts, *ODD])
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 1, 2, 0), (2, 2, 0, 0), (4, 2, 3, 0), (5, 4, 0, 1), (6, 5, 0, 0), (8, 6, 0, 0)}
    kept = {r["doc_id"] for r in decontamination.without_benchmark_items(docs, benchmark, block_chars=30).collect()}
    assert kept == set(range(len(texts) + len(ODD))) - {0, 2, 4, 5, 6, 8}


def test_text_statistics():
    text = "a b c d e a b c d e x#\n\nsame line\n \nsame line\nHI! &"
    n, chars, symbols, duplicates, repeated, lines, capitals, marks = quality.text_stats(text)
    assert (n, symbols, duplicates, repeated, lines, capitals, marks) == (17, 2, 1, 10, 4, 2, 1)
    assert chars == sum(len(w) for w in WORDS.findall(text))
    assert all(quality.text_stats(t) == (0,) * 8 for t in ODD[:3])


def test_binomial_tail():
    for n, p in ((10, 0.3), (60, 0.02), (200, 0.9)):
        for k in (0, 1, n // 2, n - 1, n):
            exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
            assert quality.at_most(k, n, p) == pytest.approx(exact, rel=1e-9, abs=1e-12)


def test_cutoffs_spare_good_documents_and_need_enough_labels(spark):
    good = [prose(i, 40) for i in range(3000)]
    junk = ["# ".join(prose(i, 40).split()) for i in range(50)]
    docs = docs_df(spark, good + junk).withColumn("lang", F.when(F.col("doc_id") == 0, None).otherwise(F.col("lang")))
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3050)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(docs, labels).collect()}
    assert kept == set(range(3000))
    few = labels.where("doc_id < 100 or doc_id >= 3000")
    judged = by_id(quality.judged_documents(docs, few))
    assert judged[3001]["kept"] and not judged[3001]["base_failed"]  # nothing proves a cutoff, so none applies


def test_four_languages_with_450_good_documents_each_reject_junk(spark):
    good = [prose(i, 40) for i in range(1800)]
    junk = ["# ".join(prose(i, 40).split()) for i in range(8)]
    language = F.element_at(F.array(*map(F.lit, ("de", "en", "es", "fr"))), (F.col("doc_id") % 4 + 1).cast("int"))
    docs = docs_df(spark, good + junk).withColumn("lang", language)
    labels = spark.createDataFrame([(i, int(i < 1800)) for i in range(1808)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.good_documents(docs, labels).collect()} == set(range(1800))


def test_a_measure_common_in_good_documents_does_not_hold_up_the_others():
    times = np.array([9000, 1000])
    exceeded = {name: np.array([0.0, 0.3 if name == "symbols_per_word" else 0.0]) for name in quality.MEASURES}
    cutoffs = quality.proven_cutoffs(exceeded, times, 0.01, 0.05)
    assert cutoffs == {name: 0.35 if name == "symbols_per_word" else 0.05 for name in quality.MEASURES}


def test_url_parts_and_rules(spark):
    pages = [
        (1, "https://A.Example.org/es/1?x#y", ""), (2, "http://example.org/en/12", None), (3, "x.com/fr/", ""), (4, None, None),
        (5, "https://b.com#/fr/", ""), (6, "https://b.com/fr/9", ""), (7, "https://b.com/de/", ""), (8, "ftp://notexample.org/es/", ""), (9, "", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rule", F.lit("x")).withColumn("host", F.lit("x"))
    rules = spark.createDataFrame(list(urls.RULES), "domain string, prefix string, action string")
    rows = {r["page_id"]: tuple(r)[1:] for r in urls.judged_pages(df, rules).collect()}
    assert rows == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("b.com", "", None, "allow"), 6: ("b.com", "/fr/9", "com/fr/", "allow"),
        7: ("b.com", "/de/", "com/de/", "block"), 8: ("notexample.org", "/es/", "org/", "allow"), 9: ("", "", None, "allow"),
    }


def test_aliases_inherit_decisions_and_allow_outweighs_block(spark):
    canonical = '<link href="{}" rel="canonical">'
    refresh = "<META http-equiv='refresh' content='0; url={}'>"
    pages = [
        (1, "https://bad.net/a", ""), (2, "https://mirror.net/x", canonical.format("https://bad.net/a")),
        (3, "https://far.net/y", refresh.format("//mirror.net/x")), (4, "https://other.net/", ""),
        (5, "https://good.net/b", canonical.format("https://www.bad.net/c")), (6, "https://bad.net/c", ""), (7, "https://copy.net/z/1", refresh.format("https://good.net/b")),
        (8, "http://copy.net/z/2", canonical.format("1")),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("good.net", "/", "allow")], "domain string, prefix string, action string")
    verdict = {r["page_id"]: r["verdict"] for r in urls.judged_pages(df, rules).collect()}
    assert verdict == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "allow"}


def test_only_true_aliases_share_a_decision(spark):
    canonical = '<link rel=canonical href="{}">'
    pages = [
        (1, "https://tube.net/watch?v=1", canonical.format("https://bad.net/a")), (2, "https://tube.net/watch?v=2", ""),
        (3, "https://mirror.net/p", canonical.format("https://bad.net/not/in/the/table")),
        (4, "https://m.com/", ""), (5, "https://www.com/", ""), (6, "https://m.shop.net/", canonical.format("http://bad.net/")), (7, "https://shop.net", ""),
        (8, "https://deep.net/a/b/page", canonical.format("../../c")), (9, "https://deep.net/c", canonical.format("/x/../../y/./?q=1&amp;r=2#z")),
        (10, "https://deep.net/y?q=1&r=2", canonical.format("//bad.net/..")), (11, "https://tube.net/watch?v=3", canonical.format("?v=1")),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("www.com", "/", "block")], "domain string, prefix string, action string")
    verdict = {r["page_id"]: r["verdict"] for r in urls.judged_pages(df, rules).collect()}
    assert {page for page, v in verdict.items() if v == "block"} == {1, 3, 5, 6, 7, 8, 9, 10, 11}
    assert urls.judged_pages(df.where("page_id < 0"), rules).count() == 0


def test_empty_tables(spark):
    docs = docs_df(spark, [None]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert substrings.remove_repeated_passages(docs).count() == 0
    assert quality.good_documents(docs, labels).count() == 0
    assert decontamination.find_benchmark_items(docs, benchmark).count() == 0
