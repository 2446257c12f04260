import random

import numpy as np

from oplens.llm import decontaminate
from oplens.llm.membership import without

DOCS = "doc_id long, text string, item_id string, score int"


def plain_score(a, b):
    """Smith-Waterman, cell by cell."""
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h)) / (2 * len(a))


def test_alignment_against_a_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        score, first, last = decontaminate.align(np.array(a), np.array(b))
        assert score == plain_score(a, b)
        assert not score or plain_score(a, b[first:last + 1]) == score


def corpus():
    rng = random.Random(2)
    vocabulary = ["the", "of", "and"] * 60 + [f"w{i}" for i in range(900)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    items = [prose(rng.randrange(12, 60)) for _ in range(30)]
    docs, want = [" ".join(prose(200)) for _ in range(200)], set()
    for n, item in enumerate(items):
        edited = [rng.choice(vocabulary) if i % 6 == 5 else w for i, w in enumerate(item) if i % 17 != 16]
        for leaked in (item, edited):
            want.add((len(docs), n))
            docs.append(" ".join(prose(rng.randrange(90)) + leaked + prose(rng.randrange(90))).title() + ".")
    return docs, [" ".join(i) for i in items], want


def test_copies_and_edited_copies_are_found(spark, monkeypatch):
    docs, items, want = corpus()
    rows = [(i, t, "x", 1) for i, t in enumerate([*docs, None, "", "a b"])]
    items = spark.createDataFrame([*enumerate(items), (90, None), (91, "the"), (0, items[0])], "item_id int, text string")
    for chars in (8_000_000, 3000):  # in one pass, and in several
        monkeypatch.setattr(decontaminate, "PASS_CHARS", chars)
        got = decontaminate.leaks(spark.createDataFrame(rows, DOCS), items).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
        full = [r for r in got if r.score == 1]
        assert len(full) >= 30
        for r in full:
            passage = decontaminate.words(docs[r.doc_id])[r.first_word:r.last_word + 1]
            assert passage == corpus()[1][r.item_id].split()


def test_against_alignment_of_every_document_with_every_item(spark):
    docs, items, _ = corpus()
    docs, items = docs[150:], items[:12]
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.leaks(
        spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], DOCS), spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()}
    number = {w: i for i, w in enumerate({w for t in docs + items for w in decontaminate.words(t)})}
    docs, items = ([np.array([number[w] for w in decontaminate.words(t)]) for t in texts] for texts in (docs, items))
    scores = {(i, j): decontaminate.align(item, doc)[0] for i, doc in enumerate(docs) for j, item in enumerate(items)}
    assert got == {pair: score for pair, score in scores.items() if score >= 0.5}


def test_a_common_phrase_stores_no_passages(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(decontaminate, "stored", lambda df, name: kept.append(df.cache()) or kept[-1])
    docs = [(i, f"a{i} b{i} as we know c{i} d{i}", "x", 1) for i in range(100)]
    items = [(i, f"p{i} q{i} r{i} s{i} as we know t{i} u{i} v{i} w{i}") for i in range(200)]
    found = decontaminate.leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    assert found.count() == 0 and sum(df.count() for df in kept) == 0


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d", None, None)], DOCS)
    assert decontaminate.leaks(none, some.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")).count() == 0
    assert decontaminate.leaks(some, items).count() == 0


def test_without_keeps_all_other_rows(spark):
    docs = spark.createDataFrame([(i, "t", None, i) for i in [*range(500), 7, None]], DOCS)
    gone = spark.createDataFrame([(i,) for i in [*range(0, 500, 3), 3, None]], "id long")
    got = without(docs, "doc_id", gone)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted([i for i in range(500) if i % 3] + [7])
