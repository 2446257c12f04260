import hashlib
import random

import pytest
from pyspark.sql import functions as F

from oplens.llm import merkle

SCHEMA = "doc_id long, lang string, text string, tree int, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    """Every level of a tree, from the leaves to the root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def path(tree, at):
    found = ""
    for nodes in tree[:-1]:
        found += "".join(nodes[at ^ 1:(at ^ 1) + 1])
        at >>= 1
    return found


def check(spark, rows):
    """Compare roots and proofs with trees built by plain loops."""
    leaf = merkle.digest("doc_id", "lang", "text").alias("leaf")
    df = spark.createDataFrame(rows, SCHEMA).select("*", leaf).repartition(7)
    got = merkle.prove(df, tree="lang", order="doc_id", leaf="leaf").select(
        "*", merkle.siblings("proof").alias("siblings"), merkle.folded("leaf", "proof").alias("folded"),
        merkle.folded(F.sha2(F.lit("other"), 256), "proof").alias("wrong")).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r[0] or -1, r[2] or "") for r in rows)
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for n in names:
        own = sorted(((r[0] is not None, r[0] or 0, plain(r[:3])) for r in rows if r[1] == n))
        trees[n] = [x[2] for x in own], levels([x[2] for x in own])
    top = levels([trees[n][1][-1][0] for n in names])
    for r in got:
        leaves, tree = trees[r.lang]
        assert r.leaf == plain((r.doc_id, r.lang, r.text)) and r.subroot == tree[-1][0]
        assert r.root == r.folded == top[-1][0] != r.wrong
        ends = path(top, names.index(r.lang))
        assert r.siblings in {path(tree, i) + ends for i, x in enumerate(leaves) if x == r.leaf}


@pytest.mark.parametrize("height", [1, 2, 8])
def test_proofs_equal_those_of_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rng = random.Random(height)
    sizes = {"en": 77, "de": 5, None: 3, "": 2, "é": 1, "z": 16}
    rows = [(rng.randrange(10**6), lang, "x" * rng.randrange(5), 1, "r") for lang, n in sizes.items() for _ in range(n)]
    rows += rows[:2] + [(None, "en", None, None, None), (None, "en", "", None, None), (7, "en", "-", 0, "")]
    check(spark, rows)


def test_trees_of_several_passes(spark):
    check(spark, [(i * 3, "en", str(i), None, None) for i in range(700)])


def test_one_row_and_none(spark):
    check(spark, [(5, None, "only", None, None)])
    none = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert merkle.prove(none, tree="lang", order="doc_id", leaf="leaf").count() == 0


def test_digest_keeps_neighbours_and_nulls_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc")]
    got = {r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.digest("a", "b")).collect()}
    assert len(got) == len(rows)
