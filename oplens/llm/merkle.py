"""A Merkle manifest of a table: one digest for all rows, and for each row a short proof that it is among them.

Rows are the leaves of one tree per group. Every two neighbouring nodes are
hashed to one above them, and so is a node left over at the end, until one
remains. The roots of the groups are the leaves of a last tree.

The proof of a row lists what its hash meets on the way to the root. A pass
over the nodes of one level builds the next HEIGHT levels and gives each node
its steps to the ancestor there. Then the passes are joined with one another:
each join doubles the distance to the ancestor and appends that one's steps,
until every leaf reaches the root. So a tree of n rows takes about
log(n) / HEIGHT passes, and as many joins as the logarithm of that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oplens.llm.frames import stored

#: Levels that one pass builds; 2**HEIGHT nodes meet in a task.
HEIGHT = 8
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
STEPS = "array<struct<before: string, after: string>>"


def digest(*values: Column | str) -> Column:
    """Lower-case hex SHA-256 of values that tells null from empty and keeps neighbours apart.

    Each value goes in as its number of UTF-8 bytes, a colon and its text; a null as a hyphen.
    """
    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof as one text, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a leaf in its tree counted from 0, and ``total``, the tree's number of leaves.

    The table is sorted over all tasks; only counts per task and tree are added up in one place.
    """
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("id", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("id", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("tree", part).agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(tree).alias("total")))
    return (rows.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "shift"))


def _above(hashes: list[str], total: int, height: int) -> tuple[list[list[dict]], str]:
    """The steps of each of up to 2**height neighbours towards their ancestor, and that one's hash.

    ``total`` counts the nodes of the whole level: where one remains, it is the root.
    """
    steps: list[list[dict]] = [[] for _ in hashes]
    for level in range(height):
        if total == 1:
            break
        for i, own in enumerate(steps):
            other = (i >> level) ^ 1
            there = hashes[other] if other < len(hashes) else ""
            own.append({"before": there, "after": ""} if other & 1 == 0 else {"before": "", "after": there})
        hashes = [hashlib.sha256("".join(hashes[i:i + 2]).encode()).hexdigest() for i in range(0, len(hashes), 2)]
        total = -(-total // 2)
    return steps, hashes[0]


def _climbed(nodes: DataFrame) -> DataFrame:
    """For nodes of one level (tree, at, total, hash), the steps to their ancestor HEIGHT levels up and its hash, ``top``."""
    height = HEIGHT

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for i in range(0, b.num_rows, 4096) for r in b.slice(i, 4096).to_pylist())
        for (tree, _), group in groupby(rows, lambda r: (r["tree"], r["block"])):
            group = list(group)
            steps, top = _above([r["hash"] for r in group], group[0]["total"], height)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(group)), pa.array([r["at"] for r in group], pa.int64()),
                 pa.array([r["total"] for r in group], pa.int64()), pa.array(steps, pa.list_(STEP)), pa.array([top] * len(group))],
                ["tree", "at", "total", "steps", "top"])

    return (nodes.select("tree", F.shiftright("at", HEIGHT).alias("block"), "at", "total", "hash")
            .repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
            .mapInArrow(climb, f"tree string, at long, total long, steps {STEPS}, top string"))


def _proven(leaves: DataFrame) -> DataFrame:
    """Return tree, at and steps to the root of the tree, for numbered leaves (tree, at, total, hash)."""
    passes, most = [], leaves.agg(F.max("total")).first()[0] or 0
    nodes = leaves.select("tree", "at", "total", "hash")
    while most > 1 or not passes:
        passes.append(stored(_climbed(nodes), "merkle-steps"))
        first = passes[-1].where((F.col("total") > 1) & (F.col("at") % (1 << HEIGHT) == 0))
        nodes = first.select("tree", F.shiftright("at", HEIGHT).alias("at"), F.ceil(F.col("total") / (1 << HEIGHT)).alias("total"),
                             F.col("top").alias("hash"))
        most = -(-most >> HEIGHT)
    paths, reach = [p.select("tree", "at", "steps") for p in passes], HEIGHT
    while len(paths) > 1:
        for i in range(0, len(paths) - 1, 2):
            ahead = paths[i + 1].select("tree", F.col("at").alias("up"), F.col("steps").alias("more"))
            paths[i] = (paths[i].withColumn("up", F.shiftright("at", reach)).join(ahead, ["tree", "up"], "left")
                        .select("tree", "at", F.concat("steps", F.coalesce("more", F.array().cast(STEPS))).alias("steps")))
        paths, reach = paths[::2], 2 * reach
    return paths[0]


def prove(rows: DataFrame, *, tree: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row; columns of these names are replaced.

    Rows with equal ``tree`` form a tree, in ascending ``order`` and, where that
    is equal, in that of ``leaf``, their digest. Trees follow each other by
    name, in bytes. Nulls are a tree and come first in any order. Repeated rows
    are leaves of their own. An empty table gives no rows. A single row is its
    own subroot, and a single subroot the root.
    """
    rows = rows.drop("subroot", "root", "proof")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    leaves = _numbered(rows.select(name.alias("tree"), F.col(leaf).alias("hash"), F.struct("*").alias("row"), F.col(order).alias("order")),
                       ["order", "hash"])
    leaves = stored(leaves.select("tree", "at", "total", "hash", "row"), "merkle-leaves")
    own = _proven(leaves)
    subroots = (leaves.where("at = 0").join(own.where("at = 0"), ["tree", "at"])
                .select(F.lit("").alias("tree"), F.col("tree").alias("name"), folded("hash", "steps").alias("hash")))
    subroots = stored(_numbered(subroots, ["name"]), "merkle-subroots")
    above = stored(subroots.join(_proven(subroots), ["tree", "at"]).select(
        F.col("name").alias("tree"), F.col("hash").alias("subroot"), F.col("steps").alias("above"), folded("hash", "steps").alias("root")),
        "merkle-roots")
    return (leaves.join(own, ["tree", "at"]).join(above, "tree")
            .select("row.*", "subroot", "root", F.concat("steps", "above").alias("proof")))
