"""Find all pairs of documents whose sets of word shingles are similar: a chosen-path join.

Sets are compared by Jaccard similarity. Each is drawn as a sketch of least
hashes; two sets agree at a place of the sketch with a chance equal to their
similarity. A run splits all sets by their values at a few places chosen for
the path so far, and splits large buckets again, so frequent shingles never
bring many unrelated sets together. Small buckets are compared by brute force.
Runs are repeated until similar sets meet with the chance asked for.

What meets is joined into groups, and within a group the links are checked on
the full sets. So the result has no false links, and each pair counts once.

Large groups of near copies take no more work per set than small ones, as one
minus the similarity is a distance. In a large bucket, sets that are very near
to its centre leave: whatever is similar to them is near enough to the centre to
be linked with it. A bucket that mostly holds sets of one group is not split
further: only the few others are compared with it. In a large group, sets within half the distance of a link
from its centre are linked with each other; they are counted, not compared.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplens.llm.components import components
from oplens.llm.frames import stored
from oplens.llm.hashing import Stretches
from oplens.llm.meetings import EQUAL, GUEST, HOST, meetings
from oplens.llm.membership import members as filter_of

PLACES = 64
_draw = np.random.default_rng(11)
FACTORS, SHIFTS = (_draw.integers(0, 1 << 64, PLACES, np.uint64) | np.uint64(1) for _ in range(2))
#: Buckets of more sets are split again, at most DEPTH times; sets still together then are taken to be alike.
SMALL, DEPTH = 64, 6
#: Buckets with no more sets outside their largest group of linked sets are not split, but compared in parts of PART sets.
STRANGERS, PART = 256, 4096
#: Sets of a group that are checked against each other in one go; larger groups are checked block by block.
BLOCK = 1000


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, in lower case and without punctuation.

    A text with fewer words is one shingle, one without words none.
    """
    found = re.findall(r"\w+", (text or "").lower())
    if not found:
        return np.empty(0, np.uint64)
    raw = " ".join(found).encode("utf-8", "replace")
    spaces = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(raw))
    n = max(1, len(found) - words + 1)
    return np.unique(Stretches(raw).hashes(starts[:n], ends[len(ends) - n:]))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The least value, as 32 bits, of each of PLACES rearrangements of the hashes."""
    least = np.full(PLACES, np.uint64(0xFFFFFFFFFFFFFFFF))
    for i in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[i:i + 1024, None] * FACTORS + SHIFTS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Return id, row, key and places: a hash of the whole set, null if it is empty, and its sketch."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            sets = [shingles(t, words) for t in batch["text"].to_pylist()]
            keys = [_key(s) if len(s) else None for s in sets]
            places = [sketch(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["row"], pa.array(keys, pa.int64()), pa.array(places, pa.list_(pa.int32()))],
                ["id", "row", "key", "places"])

    return docs.mapInArrow(read, "id long, row long, key long, places array<int>")


def _key(hashes: np.ndarray) -> int:
    return int(Stretches(hashes.tobytes()).hashes(np.array([0]), np.array([8 * len(hashes)])).view(np.int64)[0])


def _children(node, places):
    """The buckets that a set goes to from a node: its values at one or two places, 1.25 on average."""
    def child(turn: int):
        place = F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(PLACES)).cast("int")
        return F.xxhash64(node, place, F.get(places, place))

    return F.when(F.pmod(F.xxhash64(node, F.lit(-1)), F.lit(4)) == 0, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which sets of that similarity have met with a chance of ``recall`` even on the longest path.

    All runs use the same sketches, and two of them may agree at fewer places than the similarity suggests. So the
    chance is averaged over the number of places. Raises ValueError if sketches are too short for that recall.
    """
    places = range(PLACES + 1)
    weights = np.array([math.comb(PLACES, k) * similarity ** k * (1 - similarity) ** (PLACES - k) for k in places])
    if 1 - weights[0] <= recall < 1 or recall >= 1 > similarity:
        raise ValueError(f"sketches of {PLACES} places cannot find sets of similarity {similarity} with a chance of {recall}")
    agree, meet = np.array(places) / PLACES, np.ones(PLACES + 1)
    for _ in range(DEPTH):  # the chance that a path of shared buckets goes on to the next depth
        one = agree * meet
        meet = 0.75 * one + 0.25 * (1 - (1 - one) ** 2)

    def met(runs: int) -> float:
        return float(weights @ (1 - (1 - meet) ** runs))

    most = 1
    while met(most) < recall:
        most *= 2
    return bisect_left(range(most), recall, most // 2, key=met)


def candidates(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Return links (a, b) that join all sets which may be similar, from stored rows of distinct (key, places)."""
    alike = similarity - 4 * math.sqrt(similarity * (1 - similarity) / PLACES)
    runs = F.sequence(F.lit(1).cast("long"), F.lit(runs_needed(similarity, recall)).cast("long"))
    nodes = sets.select("key", F.explode(runs).alias("run"), "places").select(
        "key", F.explode(_children(F.col("run"), F.col("places"))).alias("node"), F.lit(None).cast("long").alias("group"))
    found, linked = [], []
    for depth in range(1, DEPTH + 1):
        nodes = stored(nodes.distinct(), "paths")
        # Sets of a group have been joined by links already. All that a bucket can still find are links of the strangers,
        # the sets outside its largest group. Few of them are compared with the whole bucket, however large it is.
        groups = nodes.groupBy("node", "group").agg(F.count("*").alias("n"), F.min("key").alias("b"), F.sum(F.shiftright(F.xxhash64("key"), 24)).alias("members"))
        known = F.when(F.col("group").isNotNull(), F.struct("n", "group"))
        sizes = stored(groups.groupBy("node").agg(F.sum("n").alias("n"), F.min("b").alias("b"), F.sum("members").alias("members"), F.max(known).alias("top"))
                       .select("node", "n", "b", "members", "top.group", (F.col("n") - F.coalesce("top.n", F.lit(0))).alias("strangers"))
                       .where("n > 1 AND strangers > 0"), "path-sizes")
        few = (F.col("n") <= SMALL) | F.col("group").isNotNull() & (F.col("strangers") <= STRANGERS)
        # Buckets with the same members, as every run makes from the same few similar sets, are compared once.
        small = sizes.where(few).groupBy("n", "members").agg(F.min_by(F.struct("node", F.col("group").alias("top")), "node").alias("one")).select("one.*", "n")
        found.append(_alike(nodes.join(small, "node").join(sets, "key"), alike))
        large = sizes.where(~few)
        if large.isEmpty():
            break
        centres = large.select("node", "b").join(sets.select(F.col("key").alias("b"), F.col("places").alias("centre")), "b")
        agree = F.aggregate(F.zip_with("places", "centre", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / PLACES
        together = stored(nodes.select("key", "node").join(centres, "node").join(sets, "key").select(
            "key", "b", agree.alias("agree"), _children(F.col("node"), F.col("places")).alias("children")), "centres")
        # At the last depth, sets that are still together are taken to be alike.
        linked.append(together.where(F.col("agree") >= (alike if depth < DEPTH else 0)).select(F.col("key").alias("a"), "b"))
        if depth < DEPTH:
            groups = components(reduce(DataFrame.unionAll, linked)).select(F.col("node").alias("key"), F.col("component").alias("group"))
            # Sets this near leave: what is similar to them agrees with the centre in more than ``alike`` of all places.
            nodes = together.where(F.col("agree") < 1 - (similarity - alike) / 4).join(groups, "key", "left").select(
                "key", F.explode("children").alias("node"), "group")
    return reduce(DataFrame.unionAll, found + linked).distinct()


def _linked(near: np.ndarray) -> np.ndarray:
    """The least row that each row is connected with, for a symmetric table of links."""
    label = np.arange(len(near))
    near = near | np.eye(len(near), dtype=bool)
    while True:
        new = np.where(near, label, len(near)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _alike(members: DataFrame, least: float) -> DataFrame:
    """Compare the sketches in each bucket of (node, n, top, key, group, places); link sets that agree in ``least`` of all places.

    Sets of the group ``top`` are linked already, so they are only compared with the others. A bucket is dealt to several
    tasks if its ``n`` sets are many; each of them gets all the others.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n, part, k, s, p) for b in batches for i in range(0, b.num_rows, 1024) for n, part, k, s, p in zip(
            *(b[c][i:i + 1024].to_pylist() for c in ("node", "part", "key", "stranger")),
            b["places"][i:i + 1024].flatten().to_numpy().reshape(-1, PLACES)))
        out = []
        for _, group in groupby(rows, lambda r: r[:2]):
            _, _, keys, strange, places = zip(*group)
            places, strange = np.stack(places), np.array(strange)
            other, joined = np.flatnonzero(strange), np.flatnonzero(~strange)
            near = (places[other, None] == places[None]).mean(axis=2) >= least
            out += [(keys[other[i]], keys[other[j]]) for i, j in enumerate(_linked(near[:, other])) if i != j]
            if len(joined):
                near = near[:, joined]
                out += [(keys[other[i]], keys[joined[near[i].argmax()]]) for i in np.flatnonzero(near.any(axis=1))]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    stranger, parts = ~F.coalesce(F.col("group") == F.col("top"), F.lit(False)), F.ceil(F.col("n") / PART).cast("int")
    part = F.when(stranger, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.hash("key"), parts)))
    dealt = members.select("node", "key", stranger.alias("stranger"), "places", F.explode(part).alias("part"))
    return dealt.repartition("node", "part").sortWithinPartitions("node", "part").mapInArrow(compare, "a long, b long")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are at least so similar."""
    sizes = np.array([len(s) for s in sets])
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.bincount(which)[which] > 1  # values of one set only are in no intersection
    _, which = np.unique(which[common], return_inverse=True)
    owner, both = owner[common], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(which, kind="stable")
    which, owner = which[order], owner[order]
    for low in range(0, int(which[-1]) + 1 if len(which) else 0, 4096):
        a, b = np.searchsorted(which, [low, low + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], which[a:b] - low] = 1
        both += table @ table.T
    union = sizes[:, None] + sizes[None] - both
    return both >= similarity * union - 1e-6


def _member_sets(docs: DataFrame, groups: DataFrame, words: int) -> DataFrame:
    """Return key, copies, group and the full set of each row of ``groups``, from ``docs`` of row and text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.present(batch["place"])))
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                sets = [shingles(t, words).tobytes() for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(sets, pa.binary())], ["row", "set"])

    # Only texts that are probably in a group are read again; the filter's size is bounded.
    wanted = filter_of(groups, "row")
    full = docs.select("row", wanted.place("row").alias("place"), "text").mapInArrow(read, "row long, set binary")
    return full.join(groups, "row").select("key", "copies", "group", "set")


def _grouped(rows: DataFrame, by: list[str], work: Callable[[list[dict]], list[tuple]], schema: str) -> DataFrame:
    """Bring the rows of each group to one task, hand them over as one list and return what ``work`` makes of it."""
    names, kinds = zip(*[c.split() for c in schema.split(", ")])
    types = [{"long": pa.int64(), "boolean": pa.bool_()}[k] for k in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (r for b in batches for i in range(0, b.num_rows, 256) for r in b.slice(i, 256).to_pylist())
        out = []
        for _, group in groupby(found, lambda r: [r[c] for c in by]):
            out += work(list({r["key"]: r for r in group}.values()))  # a repeated row brings its text twice
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], list(names))
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], list(names))

    return rows.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def _near_centre(members: DataFrame, similarity: float) -> DataFrame:
    """Return key and near for the members of large groups: whether half a link's distance or less parts them from the centre.

    A group is dealt to several tasks; each of them also gets the centre, the member with the least key.
    """
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.min("key").alias("centre")).where("parts > 1")
    own = F.when(F.col("key") == F.col("centre"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.hash("key"), F.col("parts"))))

    def measure(group: list[dict]) -> list[tuple]:
        middle = np.frombuffer(next(r["set"] for r in group if r["key"] == r["centre"]), np.uint64)
        found = []
        for r in group:
            other = np.frombuffer(r["set"], np.uint64)
            both = len(np.intersect1d(middle, other, assume_unique=True))
            found.append((r["key"], both >= (1 + similarity) / 2 * (len(middle) + len(other) - both)))
        return found

    dealt = members.join(parts, "group").select("group", "key", "centre", "set", F.explode(own).alias("part"))
    return _grouped(dealt, ["group", "part"], measure, "key long, near boolean").distinct()


def _checked(docs: DataFrame, groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """Check the links within each group on their full sets.

    ``docs`` holds row and text, ``groups`` the row that has each key's text, key, copies and group. Returns rows of key, other and links:
    a linked set, or the key itself, and how many documents of other sets it is linked with. A key may have several rows.
    """
    members = stored(_member_sets(docs, groups, words), "member-sets")
    near = stored(_near_centre(members, similarity), "near-centres")
    known = stored(groups.join(near, "key", "left").select("key", "copies", "group", F.coalesce("near", F.lit(False)).alias("near")), "set-roles")
    circles = known.where("near").groupBy("group").agg(F.sum("copies").alias("all"), F.min("key").alias("other"))
    certain = known.where("near").join(circles, "group").select("key", "other", (F.col("all") - F.col("copies")).alias("links")).where("links > 0")
    circle = F.xxhash64("group").alias("list")
    lists = (known.where("NOT near").select("key", F.col("group").alias("list"), F.lit(EQUAL).alias("role"))
             .unionAll(known.select("key", circle, F.when(F.col("near"), HOST).otherwise(GUEST).alias("role"))))

    def check(group: list[dict]) -> list[tuple]:
        linked = _similar([np.frombuffer(r["set"], np.uint64) for r in group], similarity)
        np.fill_diagonal(linked, False)
        role, block = (np.array([r[c] for r in group]) for c in ("role", "block"))
        if role[0] != EQUAL:
            linked &= role[:, None] != role[None]
        elif group[0]["x"] != group[0]["y"]:
            linked &= block[:, None] != block[None]
        counts = linked @ np.array([r["copies"] for r in group], np.int64)
        return [(r["key"], group[j]["key"], int(n)) for r, j, n in zip(group, _linked(linked), counts) if n]

    rows = meetings(lists, BLOCK).join(members.select("key", "copies", "set"), "key")
    return _grouped(rows, ["list", "x", "y"], check, "key long, other long, links long").unionAll(certain)


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Return doc_id, class_id and links for every row of ``docs``.

    ``links`` counts the other rows whose sets of ``words``-word shingles have
    a Jaccard similarity of at least ``similarity``; linked rows, directly or
    over others, form a class, named by its least id. Rows with equal sets are
    copies, compared once. Texts without words, null ones too, are linked with
    nothing and have their own id as class. Repeated rows are copies. Ids must be integers.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))
    rows = stored(_sets(texts, words), "shingle-sets")
    distinct = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"), F.min("row").alias("row"), F.first("places").alias("places")), "distinct-sets")
    groups = components(candidates(distinct.select("key", "places"), similarity, recall)).withColumnRenamed("component", "group")
    members = stored(distinct.join(groups.withColumnRenamed("node", "key"), "key").select("row", "key", "copies", "group"), "set-groups")
    checked = stored(_checked(texts.select("row", "text"), members, words, similarity), "set-links")
    classes = components(checked.select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = checked.groupBy("key").agg(F.sum("links").alias("linked"))
    known = (distinct.select("key", "id", "copies").join(classes.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    named = known.groupBy("component").agg(F.min("id").alias("class_id"))
    by_set = known.join(named, "component").select("key", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (rows.select("id", "key").join(by_set, "key", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
