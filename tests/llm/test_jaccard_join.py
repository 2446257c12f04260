import random
import re
from collections import defaultdict

import numpy as np
import pytest

from oplens.llm import jaccard_join as jj
from oplens.llm.components import components
from oplens.llm.meetings import meetings

SCHEMA = "doc_id long, text string, key string, group int, places string"


def plain(texts, words=5, similarity=0.8):
    """Compare every text with every other one."""
    sets = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links, least = [0] * len(texts), list(range(len(texts)))
    near = defaultdict(list)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= similarity * len(a | b):
                links[i] += 1
                near[i].append(j)
    for i in range(len(texts)):
        todo, seen = [i], {i}
        while todo:
            new = [j for j in near[todo.pop()] if j not in seen]
            seen.update(new)
            todo += new
        least[i] = min(seen)
    return list(zip(least, links))


def corpus():
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(3000)]
    line = " ".join(rng.choices(vocabulary, k=30))
    texts = [line + " " + " ".join(rng.choices(vocabulary, k=rng.randrange(3, 120))) for _ in range(150)]

    def edited(t, times):
        w = t.split()
        for _ in range(times):
            w[rng.randrange(len(w))] = rng.choice(vocabulary)
        return " ".join(w)

    texts += [edited(t, rng.randrange(5)) for t in texts[:60] for _ in range(3)]
    hot = " ".join(rng.choices(vocabulary, k=150))
    texts += [edited(hot, 2) for _ in range(150)] + [hot] * 20
    return texts + ["a b", "A, b!", "a b c", "", None, "!!", "", "one two three four five", "one two three four five six"]


def check(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.class_id, r.links) for r in jj.near_duplicates(df).collect()}
    assert len(got) == len(texts)
    want = plain(texts)
    assert [got[i] for i in range(len(texts))] == want


def test_against_all_pairs(spark):
    check(spark)


def test_large_groups_are_checked_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(jj, "BLOCK", 40)
    check(spark)


def test_a_group_of_near_copies_is_counted_not_compared(spark, monkeypatch):
    monkeypatch.setattr(jj, "BLOCK", 50)
    compared = []
    monkeypatch.setattr(jj, "meetings", lambda lists, size: compared.append(meetings(lists, size)) or compared[-1])
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    hot = rng.choices(words, k=400)
    rows = []
    for n in (300, 600):
        texts = [" ".join(hot[:i % 399] + [rng.choice(words)] + hot[i % 399 + 1:]) for i in range(n)]
        got = jj.near_duplicates(spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)).collect()
        assert {(r.class_id, r.links) for r in got} == {(0, n - 1)}
        rows.append(compared[-1].count())
    assert rows == [0, 0]


def test_sets_linked_with_one_centre_are_not_split_again(spark, monkeypatch):
    split, store = [], jj.stored
    monkeypatch.setattr(jj, "stored", lambda df, name: split.append(name) or store(df, name))
    rng = random.Random(9)
    texts = []
    for _ in range(300):
        words = [f"w{i}" for i in range(400)]
        for at in rng.sample(range(400), 3):  # two texts share about 0.86 of their shingles
            words[at] = f"x{rng.randrange(10 ** 9)}"
        texts.append(" ".join(words))
    got = jj.near_duplicates(spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.class_id for r in got} == {0}
    assert split.count("centres") == 1


def test_a_loose_group_is_split_once_and_then_compared_with_strangers(spark, monkeypatch):
    monkeypatch.setattr(jj, "PART", 100)
    rows, store = [], jj.stored

    def counted(df, name):
        out = store(df, name)
        rows.extend([out.count()] * (name == "centres"))
        return out

    monkeypatch.setattr(jj, "stored", counted)
    rng = random.Random(12)
    hot = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(600):  # from near copies to texts that share a third of their shingles
        words = list(hot)
        for at in rng.sample(range(300), i % 40):
            words[at] = f"x{rng.randrange(10 ** 9)}"
        texts.append(" ".join(words))
    got = jj.near_duplicates(spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [(r.class_id, r.links) for r in sorted(got)] == plain(texts)
    assert sum(rows[1:]) < rows[0] / 4


def test_runs_reach_the_recall_with_one_sketch_for_all():
    rng = np.random.default_rng(1)
    pairs = 200_000
    agree = rng.binomial(jj.PLACES, 0.8, pairs) / jj.PLACES
    met = np.zeros(pairs, bool)
    for _ in range(jj.runs_needed(0.8, 0.999)):
        shared = np.ones(pairs, int)  # buckets that hold both sets
        for _ in range(jj.DEPTH):
            shared = rng.binomial(shared + rng.binomial(shared, 0.25), agree)
        met |= shared > 0
    assert met.mean() >= 0.999
    assert jj.runs_needed(1, 0.999) == 1
    with pytest.raises(ValueError):
        jj.runs_needed(0.05, 0.999)


def test_empty_table_and_repeated_ids(spark):
    assert jj.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "same words here", None, None, None), (1, "same words here", None, None, None), (None, "other", None, None, None)]
    got = jj.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.links) for r in got) == [(0, 0), (1, 1), (1, 1)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (301, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 300: 300, 301: 300}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
