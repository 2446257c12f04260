import math
import random
import re

import pytest

from oplens.llm import mixing

SCHEMA = "doc_id long, source string, text string, target string, taken int"


def plain_targets(words, weights, share, most):
    """Share by weight, stop full sources, and share what is left again."""
    names = sorted((s for s in words if s is not None), key=lambda s: s.encode()) + [None] * (None in words)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, free = {}, share * sum(words.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= most * words[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        for s in full:
            out[s] = most * words[s]
            left -= out[s]
        free -= full
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    names = ["b", "a", None, "é", "Z", "tiny", "", "empty"]
    out = [(i, rng.choices(names[:5] + [""], [60, 20, 5, 5, 5, 5])[0], "word\t" * rng.randrange(0, 90), "clash", 1)
           for i in range(3000)]
    return out + [(3000, "tiny", "one two three", None, None), (3001, "empty", None, None, None), (7, "a", "again", "x", 0)]


def test_targets_and_taken_words(spark, rows):
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    words, taken = {}, {}
    for _, s, text, *_ in rows:
        words[s] = words.get(s, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = plain_targets(words, (5, 2, 1), 1.5, 2.0)
    for r in got:
        assert math.isclose(r.target, want[r.source], rel_tol=1e-9, abs_tol=1e-6)
        assert 0 <= r.taken <= 2 * r["size"] and (r.shard is None) == (r.taken == 0)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for s in words:
        assert abs(taken[s] - want[s]) <= 0.03 * want[s] + 2, s
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_quotas_are_those_of_the_highest_quotients(spark):
    targets = {"large": 100000.0, "mid": 31000.0, **{f"s{i}": 600.0 + i for i in range(30)}, "none": 0.0}
    df = spark.createDataFrame([(s, 1000, t) for s, t in targets.items()], "source string, words long, target double")
    got = mixing.quotas(df, 5, 4).collect()
    block, total = got[0].block, sum(targets.values())
    count = dict.fromkeys(targets, 0)
    for shard in range(5):
        while sum(count.values()) < round(total / block * (shard + 1) / 5):
            best = max(targets, key=lambda s: (targets[s] / (2 * count[s] + 1), [-ord(c) for c in s]))
            count[best] += 1
        assert all(abs(r.upto[shard] - count[r.source]) <= 1 for r in got)
        assert sum(r.upto[shard] for r in got) == sum(count.values())


def test_documents_are_repeated_or_left_out_as_the_mix_says(spark, rows):
    docs = spark.createDataFrame(rows[:3000], SCHEMA)
    taken = {r.doc_id: (r.taken, r["size"]) for r in mixing.mix(docs).collect()}
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()}
    assert all(counts.get(i, 0) == (round(t / n) if n else 1) or t * 2 % max(n, 1) == 0 for i, (t, n) in taken.items())


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
