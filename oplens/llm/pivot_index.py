"""Link vectors of high cosine similarity: a pivot-permutation index.

Some of the vectors serve as pivots, and every vector is described by the
pivots nearest to it, in order. Near vectors see the same pivots first. So the
index is a table of inverted lists, one for each two pivots, of the vectors
that have both among their nearest: whatever meets there shares two pivots at
least. What meets is then verified by its exact similarity.

Large groups of near copies would meet in full. But such a group has a pivot in
its midst, and angles obey the triangle inequality: all vectors within half the
angle of a link from one pivot, its circle, are linked with each other. They
are counted, not compared. Other vectors are compared with a circle only if
they are near enough to the pivot to be linked with any of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplens.llm.components import components
from oplens.llm.frames import stored
from oplens.llm.meetings import EQUAL, GUEST, HOST, meetings

#: Pivots for n vectors: PER_ROOT times the root of n, so that lists stay short, but MOST_PIVOTS at most, as each task gets them all.
PER_ROOT, MOST_PIVOTS = 8, 8192
#: Pivots that describe a vector.
NEAREST = 10
#: Vectors of a list that are compared with each other in one go.
BLOCK = 500


def comparable(vector: str) -> Column:
    """True for vectors with a direction: not null, not zero, and made of finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal width as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _chosen(drawn: np.ndarray, similarity: float) -> np.ndarray:
    """Those of the drawn vectors that are not linked with an earlier one, so that a group of near copies has one pivot."""
    kept = np.empty_like(drawn)
    n = 0
    for row in drawn:
        if not n or (kept[:n] @ row).max() < similarity:
            kept[n] = row
            n += 1
    return kept[:n].astype(np.float32)


def described(vectors: DataFrame, pivots: np.ndarray, similarity: float) -> DataFrame:
    """Describe rows of node, copies and vector by numbered pivots.

    Adds ``nearest``, the nearest pivots in order, ``home``, the pivot in whose
    circle the vector is, or null, and ``visits``, pivots whose circles may hold
    vectors linked with it. Of two vectors at home, one visits the other.
    """
    depth, link = min(NEAREST, len(pivots)), math.acos(similarity)
    inside, reach = math.cos(link / 2) + 1e-6, math.cos(min(math.pi, 1.5 * link)) - 1e-6

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            near = _matrix(batch["vector"]).astype(np.float32) @ pivots.T
            found = np.argpartition(-near, depth - 1, axis=1)[:, :depth]
            found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
            nearest = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * depth, pa.array(found.ravel().astype(np.int32)))
            away = near[np.arange(len(near)), found[:, 0]] < inside
            home = np.where(away, len(pivots), found[:, 0]).astype(np.int32)
            row, pivot = np.nonzero((near >= reach) & (np.arange(len(pivots)) < home[:, None]))
            visits = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(near) + 1)).astype(np.int32), pa.array(pivot.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, nearest, pa.array(home, mask=away), visits],
                                             [*batch.schema.names, "nearest", "home", "visits"])

    return vectors.mapInArrow(describe, f"node long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, "
                                        "nearest array<int>, home int, visits array<int>")


def _lists(index: DataFrame) -> DataFrame:
    """Return key, list and role: where each vector meets others.

    Vectors without a home meet as equals in a list for each two of their nearest pivots. A circle is a list as well,
    where its members are the hosts of their guests.
    """
    pairs = F.flatten(F.transform("nearest", lambda p: F.transform(
        F.filter("nearest", lambda q: q > p), lambda q: p.cast("long") * MOST_PIVOTS + q)))
    circle, key = -1 - F.col("home").cast("long"), F.col("node").alias("key")
    return (index.where("home IS NULL").select(key, F.explode(pairs).alias("list"), F.lit(EQUAL).alias("role"))
            .unionAll(index.where("home IS NOT NULL").select(key, circle.alias("list"), F.lit(HOST).alias("role")))
            .unionAll(index.select("node", F.explode("visits").alias("home")).select(key, circle.alias("list"), F.lit(GUEST).alias("role"))))


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least row that each of n rows is connected with over links from ``a`` to ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compared(members: DataFrame, similarity: float) -> DataFrame:
    """Verify the vectors that meet in each list; ``members`` holds the columns of the meetings and of the index.

    Returns node, other and links: a vector that it is connected with, and how many rows it is linked with. Two
    equals may meet in several lists; the link counts in the first one.
    """
    def first_list(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first list that holds both, for rows of ascending pivots."""
        shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
        low = shared.argmax(axis=1)
        shared[np.arange(len(a)), low] = False
        high = shared.argmax(axis=1)
        return np.take_along_axis(a, low[:, None], 1)[:, 0] * MOST_PIVOTS + np.take_along_axis(a, high[:, None], 1)[:, 0]

    def verify(rows: pa.Table) -> pa.RecordBatch:
        lists, x, y, block, copies, role = (rows[c].to_numpy() for c in ("list", "x", "y", "block", "copies", "role"))
        vectors = _matrix(rows["vector"])
        nearest = np.sort(rows["nearest"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(lists), -1), axis=1)
        group = np.cumsum(np.append(0, (np.diff(lists) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)))
        pairs = []
        for step in range(1, len(lists)):
            a = np.flatnonzero(group[step:] == group[:-step])
            if not len(a):
                break
            a = a[np.where(role[a] == EQUAL, (x[a] == y[a]) | (block[a] != block[a + step]), role[a] != role[a + step])]
            a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= similarity]
            pairs.append((a, a + step))
        a, b = (np.concatenate([p[i] for p in pairs] or [np.empty(0, np.int64)]) for i in (0, 1))
        counts = role[a] != EQUAL
        for some in np.array_split(np.flatnonzero(~counts), len(a) // 4096 + 1):
            counts[some] = first_list(nearest[a[some]], nearest[b[some]]) == lists[a[some]]
        a, b = a[counts], b[counts]
        links = np.zeros(len(lists), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        node, some = rows["node"].to_numpy(), links > 0
        return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (node, node[_joined(a, b, len(lists))], links)], ["node", "other", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            last = np.stack([rows[c].to_numpy() for c in ("list", "x", "y")])
            begin = int((last == last[:, -1:]).all(axis=0).argmax())  # the last group may go on in the next batch
            if begin:
                yield verify(rows.slice(0, begin))
            rest = rows.slice(begin)
        if rest is not None:
            yield verify(rest)

    return (members.repartition("list", "x", "y").sortWithinPartitions("list", "x", "y")
            .mapInArrow(compare, "node long, other long, links long"))


def near_vectors(rows: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.9) -> DataFrame:
    """Return vec_id, n_links and component_id for every row of ``rows``.

    ``n_links`` counts the other rows whose vectors have a cosine similarity of
    at least ``similarity``; rows linked directly or over others form a
    component, named by its least id. Vectors that are null or zero, or hold
    nulls or infinite or undefined numbers, are linked with nothing. A shorter
    vector counts as one that ends in zeros. Repeated rows are copies. Ids must
    be integers. Other columns are ignored, and an empty table gives no rows.

    Links are exact; pairs right at the similarity are found in about 98 of 100 cases, nearer ones more often.
    """
    own = [F.xxhash64(F.lit(i), vector).alias(f"key{i}") for i in range(2)]
    ids = rows.select(F.col(vec_id).cast("long").alias("id"), *[F.when(comparable(vector), k).alias(f"key{i}") for i, k in enumerate(own)])
    fit = rows.where(comparable(vector)).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), *own)
    distinct = stored(fit.groupBy("key0", "key1").agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    kind = distinct.schema["vector"].dataType
    full = F.concat("vector", F.array_repeat(F.lit(0).cast(kind.elementType), F.lit(width) - F.size("vector"))).alias("vector")
    distinct_rows = distinct.select("node", "copies", full)
    count = min(n, MOST_PIVOTS, max(64, math.ceil(PER_ROOT * math.sqrt(n))))
    drawn = distinct.orderBy("key0", "key1").limit(count).select(full).toArrow()["vector"]  # MOST_PIVOTS vectors at most
    pivots = _chosen(_matrix(drawn), similarity) if count else np.empty((0, 0), np.float32)

    index = stored(described(distinct_rows, pivots, similarity), "pivot-index")
    members = meetings(_lists(index), BLOCK).withColumnRenamed("key", "node").join(index.select("node", "copies", "vector", "nearest"), "node")
    compared = _compared(members, similarity)
    circles = index.where("home IS NOT NULL").groupBy("home").agg(F.sum("copies").alias("all"), F.min("node").alias("other"))
    within = index.join(circles, "home").select("node", "other", (F.col("all") - F.col("copies")).alias("links")).where("links > 0")
    found = stored(compared.unionAll(within), "vector-links")

    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.select("node", "key0", "key1", "copies", "least").join(links, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(named, "component").select("key0", "key1", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (ids.join(known, ["key0", "key1"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
