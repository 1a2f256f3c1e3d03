"""Near duplicates, components and benchmark passages against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sublife.llm import set_join
from sublife.llm.components import connected_components
from sublife.llm.decontamination import edit_distance, leaks
from sublife.llm.set_join import similar_documents
from sublife.llm.words import hash_words

SCHEMA = "doc_id long, text string"


def made_text(rng, n):
    return " ".join(rng.choice(["ba", "do", "ki", "lu"]) + str(rng.randrange(400)) for _ in range(n))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], ["new" + str(rng.randrange(99))], [words[at], "more"]])
    return " ".join(words)


def roots(pairs, nodes):
    parent = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    return parent


def brute_components(rows, n, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = roots(links, sets)
    return {d: (len(s), found[d]) for d, s in sets.items()}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, n, percent, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_CLASSES", 8)  # several blocks in one group
    rng = random.Random(n)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "one two three four five")]
    shared = made_text(rng, 30)
    for _ in range(12):
        base = made_text(rng, rng.randrange(5, 200))
        for _ in range(rng.choice([1, 2, 5])):
            rows.append((len(rows), edited(rng, base, rng.randrange(5))))
        rows.append((len(rows), shared + " " + made_text(rng, 40)))
    base = made_text(rng, 150)
    rows += [(len(rows) + i, edited(rng, base, rng.randrange(6))) for i in range(40)]
    rows += [(1000 + i, base) for i in range(20)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], SCHEMA + ", n int")
    got = {r[0]: (r[1], r[2]) for r in similar_documents(docs, n, percent).collect()}
    assert got == brute_components(rows, n, percent)


def test_chains_need_pairs_in_proportion_to_their_length(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_CLASSES", 16)
    work = []
    for length in (150, 300):
        rows = [(i, " ".join(f"w{k}" for k in range(8 * i, 8 * i + 100))) for i in range(length)]
        rows += [(5000 + i, " ".join(f"x{k}" for k in range(90) if k != 2 * i)) for i in range(40)]
        docs = spark.createDataFrame(rows, SCHEMA)
        got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
        assert got == {d: 0 if d < 5000 else 5000 for d, _ in rows}
        chain = docs.where("doc_id < 5000").mapInArrow(set_join._sets(5), "doc_id long, n long, grams array<long>")
        dealt = set_join._dealt(set_join._groups(set_join._rare_grams(chain, 80)))
        work.append(dealt.select("component", "gram", "low", "high").distinct().count())
    assert work[1] < 2.5 * work[0]


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(50)] + [(100 + rng.randrange(40), 100 + rng.randrange(40)) for _ in range(30)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == roots(edges, {n for e in edges for n in e})


def test_word_hashes_follow_words():
    texts = ["Ab  cd\tAB", None, "", "ab", "x\x0by" + "z" * 3000, "cd é É"]
    words, starts = hash_words(pa.array(texts))
    names = [w for t in texts for w in (t or "").encode().lower().split()]
    assert starts.tolist() == [0, 3, 3, 3, 4, 6, 9] and len(words) == len(names)
    assert all((words[i] == words[j]) == (names[i] == names[j]) for i, j in combinations(range(len(names)), 2))


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [(i, made_text(rng, rng.randrange(12, 50))) for i in range(60)]
    docs, planted = [], set()
    for i, text in items:
        size = len(text.split())
        docs.append((i, f"{made_text(rng, 80)} {edited(rng, text, size // 10).upper()} {made_text(rng, 30)}"))
        planted.add((i, i))
    docs += [(100 + i, made_text(rng, 200)) for i in range(60)] + [(500, None), (501, ""), (502, items[0][1])]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "ba1 absent")], "item_id long, text string")
    rows = leaks(spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert (502, 0) in found and found - {(502, 0)} <= planted
    assert len(found & planted) >= 0.95 * len(planted)
    assert leaks(spark.createDataFrame(docs, SCHEMA), benchmark.limit(0)).count() == 0


def test_edit_distance_of_the_best_part():
    a = np.arange(1, 8, dtype=np.uint64)
    assert edit_distance(a, np.concatenate([[50, 51], a, [52]]).astype(np.uint64)) == 0
    assert edit_distance(a, np.array([9, 1, 2, 3, 5, 6, 7], np.uint64)) == 1
    assert edit_distance(a, np.empty(0, np.uint64)) == 7


def test_short_items_are_found(spark):
    items = [(i, " ".join(f"q{i}x{k}" for k in range(5 + i % 7))) for i in range(140)]
    docs = []
    for i, text in items:
        words = text.split()
        docs.append((i, f"before it {text} and after"))
        words[i % len(words)] = "other"
        docs.append((1000 + i, f"before it {' '.join(words)} and after"))
    found = leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(i + 1000 * edits, i, edits) for i, _ in items for edits in (0, 1)}


def test_items_of_few_words_are_found_unedited(spark):
    items = [(1, "Xylo"), (2, "xylo phone"), (3, "one two three four"), (4, ""), (5, None)]
    docs = [(1, "a XYLO b"), (None, "the xylo phone rings, xylo phone"), (3, "one two three five four"), (4, "one two three four"), (5, None)]
    found = leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.distance) for r in found) == [(0, 1, 0), (0, 2, 0), (1, 1, 0), (4, 3, 0)]


def test_leaks_equal_a_search_of_every_window(spark):
    rng = random.Random(8)
    words = "ba do ki lu ma".split()
    items = [(i, " ".join(rng.choice(words) + str(rng.randrange(6)) for _ in range(rng.randrange(1, 12)))) for i in range(40)]
    docs = [(i, " ".join(rng.choice(words) + str(rng.randrange(6)) for _ in range(rng.randrange(60)))) for i in range(40)]
    docs += [(100 + i, f"{edited(rng, text, 1)} end") for i, text in items if len(text.split()) > 1]
    want = set()
    for doc, text in docs:
        for item, wanted in items:
            a, b = (np.array([hash(w) % 2**63 for w in t.split()], np.uint64) for t in (wanted, text))
            distance = edit_distance(a, b)
            if distance <= (len(a) // 4 if len(a) >= 5 else 0):
                want.add((doc, item, distance))
    found = leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == want


def test_repeated_shared_and_missing_ids(spark, tmp_path):
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcde")
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (4, b), (4, c), (None, d), (None, d), (None, a), (None, e), (5, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(1, a), (3, b), (4, c), (None, d), (None, e), (5, None)]))
    spark.createDataFrame([(1, d)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.unseen_by_benchmark(spark, docs.where("text is null or doc_id is null"), str(tmp_path))
    assert {r.text for r in clean.collect()} == {None, a, e}
