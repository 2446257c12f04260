"""Find benchmark items that leaked into training documents, also if edited.

Rare word n-grams of the items are the seeds: where a document holds one, the
passage around it is aligned with the item by the Smith-Waterman method. Words
that were replaced, left out or added only lower the score. All documents are
read once to count the n-grams, and once more to look for the rare ones, so a
phrase that everybody uses brings nothing together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplens.llm.frames import stored

#: Characters of items that are looked for in one pass over the documents.
PASS_CHARS = 8_000_000
SEED = 3
#: The share of an item's n-grams, rarest first, that serve as seeds.
RARE = 0.75
HITS = "doc_id long, item int, start long, words array<int>"


def words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


#: What follows each text.
END = [None] * SEED


class Items:
    """Benchmark items of one pass, their words as numbers, and where each n-gram occurs."""

    def __init__(self, rows: list[tuple]) -> None:
        kept = [(item_id, found) for item_id, text in rows if len(found := words(text)) >= SEED]
        self.ids = [item_id for item_id, _ in kept]
        self.number: dict[str | None, int] = {}
        self.words = [np.array([self.number.setdefault(w, len(self.number)) for w in found], np.int32) for _, found in kept]
        self.size = len(self.number)
        keys = [np.unique(self.keys(w)) for w in self.words]
        self.number[None] = -2
        self.grams, which = np.unique(np.concatenate(keys) if keys else np.empty(0, np.int64), return_inverse=True)
        self.own = np.split(which, np.cumsum([len(k) for k in keys])[:-1]) if keys else []
        self.seek(self.own)

    def seek(self, seeds: list[np.ndarray]) -> None:
        """Look for each item by these of its n-grams only."""
        which = np.concatenate(seeds) if seeds else np.empty(0, np.int64)
        order = np.argsort(which, kind="stable")
        self.owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.at = np.searchsorted(which[order], np.arange(len(self.grams) + 1))

    def keys(self, numbers: np.ndarray) -> np.ndarray:
        """One number for every n-gram; -1 if one of its words is in no item."""
        keys, known = np.zeros(len(numbers) - SEED + 1, np.int64), np.ones(len(numbers) - SEED + 1, bool)
        for i in range(SEED):
            word = numbers[i:i + len(keys)]
            keys = keys * self.size + word
            known &= word >= 0
        return np.where(known, keys, -1)

    def found(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of texts as numbers, the places of n-grams that items hold, and which they are.

        Each text is followed by SEED places of -2; words that are in no item are -1.
        """
        found = chain.from_iterable(chain(words(t), END) for t in texts)
        numbers = np.fromiter(map(self.number.get, found, repeat(-1)), np.int32)
        if not len(self.grams):
            return numbers, np.empty(0, np.int64), np.empty(0, np.int64)
        keys = self.keys(numbers)
        places = np.flatnonzero(keys >= 0)
        keys = keys[places]
        gram = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
        held = self.grams[gram] == keys
        return numbers, places[held], gram[held]

    def hits(self, text: str | None) -> list[tuple]:
        """Passages around seeds of items: item, first word and words as numbers."""
        numbers, found, grams = self.found([text])
        numbers = numbers[:-SEED]
        by_item: dict[int, list[int]] = {}
        for at, gram in zip(found.tolist(), grams.tolist()):
            for item in self.owners[self.at[gram]:self.at[gram + 1]].tolist():
                by_item.setdefault(item, []).append(at)
        out = []
        for item, places in by_item.items():
            reach, places = len(self.words[item]), np.array(places)
            for near in np.split(places, np.flatnonzero(np.diff(places) > 2 * reach) + 1):
                start = max(0, int(near[0]) - reach)
                out.append((item, start, numbers[start:near[-1] + SEED + reach]))
        return out


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score as a share of a full match, and the first and last word of the passage in it.

    A common word counts 2, a different, missing or additional one -1.
    """
    steps = np.arange(len(passage) + 1)

    def best(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
        row, top, end = np.zeros(len(b) + 1, np.int64), 0, 0
        for word in a:
            step = np.maximum(row - 1, 0)
            step[1:] = np.maximum(step[1:], row[:-1] + np.where(b == word, 2, -1))
            row = np.maximum.accumulate(step + steps[:len(b) + 1]) - steps[:len(b) + 1]
            if row.max() > top:
                top, end = int(row.max()), int(row.argmax())
        return top, end

    score, end = best(item, passage)
    _, back = best(item[::-1], passage[:end][::-1])
    return score / (2 * len(item)), end - back, end - 1


def _seek_rare(docs: DataFrame, items: Items) -> None:
    """Count in how many documents each n-gram of the items occurs, and keep the rarest of each item as seeds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(len(items.grams), np.int64)
        for texts in (b["text"][i:i + 64].to_pylist() for b in batches for i in range(0, b.num_rows, 64)):
            numbers, places, grams = items.found(texts)
            text = np.cumsum(numbers == -2)[places]
            often += np.bincount(np.unique(text * len(often) + grams) % max(len(often), 1), minlength=len(often))
        some = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(often[some])], ["gram", "n"])

    often = np.zeros(len(items.grams), np.int64)
    for row in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toLocalIterator():
        often[row.gram] = row.n  # at most one row for each n-gram of the items of this pass
    items.seek([own[often[own] <= np.quantile(often[own], RARE, method="higher")] for own in items.own])


def _leaks_of(docs: DataFrame, items: Items, least: float) -> DataFrame:
    _seek_rare(docs, items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            out = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                   for hit in items.hits(text)]
            if out:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 ["doc_id", "item", "start", "words"])

    found = stored(docs.mapInArrow(search, HITS), "seed-hits")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            out = []
            for row in batch.to_pylist():
                item, passage = items.words[row["item"]], np.array(row["words"], np.int32)
                # With too few common words for the score, there is nothing to align.
                if np.isin(passage, item).sum() < least * len(item):
                    continue
                share, first, last = align(item, passage)
                if share >= least:
                    out.append({"doc_id": row["doc_id"], "item": row["item"], "score": share,
                                "first_word": row["start"] + first, "last_word": row["start"] + last})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    best = (found.repartition(F.xxhash64("doc_id", "start")).mapInArrow(
        score, "doc_id long, item long, score double, first_word long, last_word long")
        .groupBy("doc_id", "item").agg(F.max(F.struct("score", "first_word", "last_word")).alias("best")))
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return best.join(names, "item").select("doc_id", "item_id", "best.*")


def leaks(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
          least: float = 0.5) -> DataFrame:
    """Return doc_id, item_id, score, first_word and last_word for every benchmark item found in a document.

    ``benchmark`` has item_id and text. ``score`` is 1 for a full copy and at
    least ``least``; the last two columns tell which words of the document,
    from 0, make up the passage. Text is compared in lower case without
    punctuation. Items of fewer than SEED words, and null texts, are found
    nowhere. A document and an item make one row, even if either is repeated.
    Items are looked for in as many passes as their size needs.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // PASS_CHARS)
    found = None
    for n in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).orderBy("item_id", "text")
        part = _leaks_of(rows, Items([tuple(r) for r in own.collect()]), least)
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "first_word", "last_word")).alias("best")).select(
        "doc_id", "item_id", "best.*")
