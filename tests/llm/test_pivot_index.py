import numpy as np
import pytest

from oplens.llm import pivot_index

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def plain(rows):
    """Compare every vector with every other one."""
    width = max(len(v or []) for _, v in rows)
    own = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            own[i, :len(v)] = np.array(v, np.float32)
            own[i] /= np.linalg.norm(own[i])
    near = own @ own.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    while (new := np.where(near | np.eye(len(rows), dtype=bool), label, len(rows)).min(axis=1)).tolist() != label.tolist():
        label = new
    return {i: (int(n), rows[j][0]) for (i, _), n, j in zip(rows, near.sum(axis=1), label)}


def run(spark, rows):
    got = pivot_index.near_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5))
    return {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}


def vectors():
    rng = np.random.default_rng(4)
    found = list(rng.normal(size=(400, 32)))
    found += [v + rng.normal(size=32) * 0.2 for v in found[:100] for _ in range(3)]
    hot = rng.normal(size=32)
    found += [hot + rng.normal(size=32) * 0.1 for _ in range(150)] + [hot] * 60 + [hot * 3, hot * -1]
    return [v.astype(np.float32).tolist() for v in found]


ODD = [None, [], [0.0] * 32, [1.0, None] + [0.0] * 30, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [1e-30] * 32, [1e30] * 32, [5.0], [7.0]]


@pytest.mark.parametrize("block", [30, 500])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    rows = [(i * 2, v) for i, v in enumerate(vectors() + ODD)]
    assert run(spark, rows) == plain(rows)


@pytest.mark.parametrize("block", [7, 500])
def test_vectors_all_around_a_circle(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    turns = np.random.default_rng(2).uniform(0, 2 * np.pi, 300)
    rows = [(i, [float(np.cos(t)), float(np.sin(t)), 0.0]) for i, t in enumerate(turns)]
    assert run(spark, rows + [(900, rows[5][1]), (901, rows[5][1])]) == plain(rows + [(900, rows[5][1]), (901, rows[5][1])])


def test_recall_right_at_the_similarity(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(size=(6000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.902 * a + np.sqrt(1 - 0.902**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    got = run(spark, [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]).astype(np.float32))])
    assert sum(n for n, _ in got.values()) / len(got) > 0.96


def test_few_rows_and_none(spark):
    assert run(spark, [(3, [1.0, 2.0]), (1, [2.0, 4.0])]) == {3: (1, 1), 1: (1, 1)}
    assert run(spark, [(3, None)]) == {3: (0, 3)}
    assert pivot_index.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
