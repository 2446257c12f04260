"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of LENGTH bytes that also starts somewhere
else, in another document or in the same one. The corpus is parsed into
phrases: a phrase ends where a rolling hash takes its least value within reach
(the trigger), which depends on the text alone, so equal passages are parsed
alike. Every string of LENGTH bytes belongs to the first trigger of least value in it.

Only phrases whose text right after the trigger occurs again are looked at
further. Where all such phrases also agree in their surroundings, they repeat
as a whole. Where they differ, the distinct surroundings are brought together,
and every string in them is compared by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplens.llm.frames import stored
from oplens.llm.hashing import Stretches

LENGTH = 400
#: A trigger lies at most REACH bytes into a string, so LENGTH - REACH bytes follow it there.
REACH, GRAM = 300, 32
#: Different surroundings of one phrase that a single task compares; more are compared string by string across tasks.
TOGETHER = 5000
PHRASES = "key long, around long, n long, doc long, first long, last long"


def phrases(raw: bytes) -> np.ndarray:
    """Rows of key, around, n, first, last: strings starting from ``first`` to ``last`` share a trigger.

    ``key`` hashes the text after the trigger, ``around`` all text of these
    strings, ``n`` counts equal phrases in this document, of which one row is
    returned. Rows with n = 0 say that all their strings are known to repeat.
    """
    count = len(raw) - LENGTH + 1
    if count < 1:
        return np.empty((0, 5), np.int64)
    text = Stretches(raw)
    reach = REACH + 1
    places = np.arange(count + REACH, dtype=np.uint64)
    # Hash above, place below: the least of these is the least hash, and the first such place.
    ranked = (text.windows(GRAM)[:len(places)] & np.uint64(0xFFFFFFFF00000000)) | places
    padded = np.full(-(-len(ranked) // reach) * reach, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, reach)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    trigger = (np.minimum(backward[:count], onward[REACH:REACH + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    last = np.append(first[1:], count) - 1
    at = trigger[first]
    key = text.hashes(at, at + LENGTH - REACH).view(np.int64)
    around = (text.hashes(first, last + LENGTH) + (at - first).astype(np.uint64)).view(np.int64)
    _, kept, which, n = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
    own = np.stack([key[kept], around[kept], n, first[kept], last[kept]], axis=1)
    again = _joined(first[n[which] > 1], last[n[which] > 1])
    known = np.zeros((len(again), 5), np.int64)
    known[:, 3:] = again
    return np.concatenate([own, known])


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Join ranges, ascending by first, that touch or overlap."""
    if not len(first):
        return np.empty((0, 2), np.int64)
    reached = np.maximum.accumulate(last)
    new = np.append(True, first[1:] > reached[:-1] + 1)
    return np.stack([first[new], reached[np.append(np.flatnonzero(new)[1:] - 1, len(first) - 1)]], axis=1)


def _mapped(df: DataFrame, schema: str, function: Callable[[dict], np.ndarray | list], names: list[str]) -> DataFrame:
    """Apply ``function``, which returns the rows that a row gives, to every row."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                found = [function(row) for row in batch.slice(i, 256).to_pylist()]
                found = [x for x in found if len(x)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], names)

    return df.mapInArrow(apply, schema)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Return doc, first and last: ranges of starts of strings that occur again, from stored rows of (doc, packed)."""
    def parse(row: dict) -> np.ndarray:
        found = phrases(zstandard.decompress(row["packed"]))
        return np.insert(found, 3, row["doc"], axis=1)

    rows = stored(_mapped(docs, PHRASES, parse, ["key", "around", "n", "doc", "first", "last"]), "phrases")
    keys = (rows.where("n > 0").groupBy("key").agg(F.sum("n").alias("all"), F.min("around").alias("a"), F.max("around").alias("b"))
            .where("all > 1").select("key", (F.col("a") != F.col("b")).alias("mixed")))
    shared = stored(rows.where("n > 0").join(keys, "key"), "shared-phrases")

    mixed = shared.where("mixed").groupBy("key", "around").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc", "first", "last")).alias("at"))
    kinds = mixed.groupBy("key").agg((F.count("*") > TOGETHER).alias("wide"))
    wanted = mixed.join(kinds, "key").groupBy("at.doc").agg(
        F.collect_list(F.struct("key", "around", "n", "at.first", "at.last", "wide")).alias("wanted"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 64) for b in batches for i in range(0, b.num_rows, 64)):
            out = []
            for packed, items in zip(batch["packed"].to_pylist(), batch["wanted"].to_pylist()):
                raw = zstandard.decompress(packed)
                out += [{"key": w["key"], "around": w["around"], "n": w["n"], "wide": w["wide"],
                         "text": raw[w["first"]:w["last"] + LENGTH]} for w in items]
            yield pa.RecordBatch.from_pylist(out)

    texts = stored(docs.join(wanted, "doc").select("packed", "wanted").mapInArrow(
        surroundings, "key long, around long, n long, wide boolean, text binary"), "phrase-texts")
    offsets = _compared(texts.where("NOT wide")).unionAll(_compared_apart(texts.where("wide")))
    partly = shared.where("mixed").join(offsets, ["key", "around"]).select(
        "doc", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    return (partly.unionAll(shared.where("NOT mixed").select("doc", "first", "last"))
            .unionAll(rows.where("n = 0").select("doc", "first", "last")))


def _runs(hit: np.ndarray) -> np.ndarray:
    """First and last index of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2) - [0, 1]


def _compared(texts: DataFrame) -> DataFrame:
    """Compare all strings in the surroundings of each phrase; return the ranges that occur more than once."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for i in range(0, b.num_rows, 256) for r in b.slice(i, 256).to_pylist())
        out, held = [], 0
        for key, group in groupby(rows, lambda r: r["key"]):
            group = list(group)
            hashes = [Stretches(r["text"]).windows(LENGTH) for r in group]
            _, which = np.unique(np.concatenate(hashes), return_inverse=True)
            counts = np.bincount(which, np.repeat([r["n"] for r in group], [len(h) for h in hashes]))
            hits = np.split(counts[which] > 1, np.cumsum([len(h) for h in hashes])[:-1])
            for row, hit in zip(group, hits):
                found = _runs(hit)
                out.append(np.column_stack([np.full((len(found), 2), [key, row["around"]]), found]))
                held += len(found)
            if held > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], names)
                out, held = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], names)

    names = ["key", "around", "from", "to"]
    return (texts.select("key", "around", "n", "text").repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "key long, around long, from long, to long"))


def _compared_apart(texts: DataFrame) -> DataFrame:
    """The same for phrases with very many surroundings: one row per string, counted by its hash."""
    def strings(row: dict) -> np.ndarray:
        hashes = Stretches(row["text"]).windows(LENGTH).view(np.int64)
        return np.column_stack([np.full((len(hashes), 3), [row["key"], row["around"], row["n"]]), np.arange(len(hashes)), hashes])

    rows = _mapped(texts, "key long, around long, n long, from long, hash long", strings, ["key", "around", "n", "from", "hash"])
    again = rows.groupBy("hash").agg(F.sum("n").alias("all")).where("all > 1").select("hash")
    return rows.join(again, "hash", "left_semi").select("key", "around", "from", F.col("from").alias("to"))


def without_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and kept (the bytes left) of every row of ``docs``.

    A null text counts as empty; texts shorter than LENGTH bytes stay whole.
    Repeated rows are copies of each other, so long ones are removed whole. Empty tables give no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            packed = [packer.compress((t or "").encode()) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["doc"], pa.array(packed, pa.binary())], ["id", "doc", "packed"])

    ids = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(doc_id, text).alias("doc"), F.col(text).alias("text"))
    packed = stored(ids.mapInArrow(pack, "id long, doc long, packed binary"), "packed-texts")
    ranges = repeated_strings(packed.select("doc", "packed")).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            out = []
            for row in batch.to_pylist():
                raw = zstandard.decompress(row["packed"])
                spans = np.array(sorted((r["first"], r["last"] + LENGTH - 1) for r in row["ranges"] or []), np.int64).reshape(-1, 2)
                spans = _joined(spans[:, 0], spans[:, 1]).tolist()
                edges = [0, *(x for a, b in spans for x in (a, b + 1)), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"doc_id": row["id"], "n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": len(spans), "kept": kept})
            yield pa.RecordBatch.from_pylist(out, KEPT)

    return packed.join(ranges, "doc", "left").select("id", "packed", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
