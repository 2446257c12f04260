"""A text quality classifier made of two compression dictionaries.

One zstandard dictionary is built from good text, one from bad text. A text is
cut into pieces, each compressed with either dictionary. The dictionary that
knows such text better gives smaller pieces: the normalised difference of the
two sizes, and how well the text compresses at all, are turned into a
probability by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplens.llm.frames import stored

PIECE = 384
DICTIONARY_BYTES = 112 * 1024
#: Documents that score less are bad.
LEAST_GOOD = 0.7


def pieces(text: str | None) -> list[bytes]:
    """The whole text in UTF-8, cut every PIECE bytes."""
    raw = (text or "").encode("utf-8", "replace")
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]


@dataclass(frozen=True)
class Quality:
    """A fitted classifier."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def measures(self, texts: list[str | None]) -> np.ndarray:
        """One row of inputs to the logistic curve per text."""
        packers = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                            write_dict_id=False) for d in (self.good, self.bad)]
        empty = len(packers[0].compress(b""))
        out = np.empty((len(texts), 6))
        for i, text in enumerate(texts):
            parts = pieces(text)
            good, bad = (sum(len(p.compress(x)) - empty for x in parts) + 1 for p in packers)
            size = sum(map(len, parts)) + 1
            # How far the dictionaries differ, and how much the text repeats itself, less sure for short texts.
            differ, packs = (bad - good) / (bad + good), np.log(min(good, bad) / size)
            out[i] = 1, differ, packs, packs * packs, differ * packs, 1 / np.sqrt(size)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ np.array(self.weights), -30, 30)))


def _map_texts(df: DataFrame, value, out: str, kind: str) -> DataFrame:
    """Replace column ``text`` by ``value`` of a list of texts."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                keep = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(value(part["text"].to_pylist()))],
                                                 [*keep, out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "text")
    return df.mapInArrow(apply, f"{fields}, `{out}` {kind}")


def fit(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 8_000, sample_pieces: int = 20_000) -> Quality:
    """Fit on documents (doc_id, text) with labels (doc_id, label), label being 1 for good text and 0 for bad.

    Learns from about ``sample_rows`` documents of each label, drawn evenly
    from all labelled ones by a hash of their id. The driver sees their
    measures and about ``sample_pieces`` pieces of PIECE bytes of each label.
    Other labels and nulls are ignored. Raises ValueError if a label has no text.
    """
    known = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    shares = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    sample = known.where(reduce(Column.__or__, [
        (F.col("label") == label) & _drawn(F.xxhash64("doc_id"), sample_rows, n) for label, n in shares.items()], F.lit(False)))
    # The sample's size is bounded, whatever the number of labels.
    rows = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(sample), "doc_id"), "quality-sample")
    size = F.ceil(F.octet_length("text") / PIECE).cast("int")
    cut = (rows.where("text <> ''").select("doc_id", "label", F.encode("text", "UTF-8").alias("raw"),
                                           F.explode(F.sequence(F.lit(0), size - 1)).alias("k"))
           .select("label", F.xxhash64("doc_id", "k").alias("draw"),
                   F.expr(f"substring(raw, k * {PIECE} + 1, {PIECE})").alias("piece")))
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.sum(size).alias("n")).collect()}
    dictionaries = []
    for label in (1, 0):
        if not counts.get(label):
            raise ValueError(f"no text with label {label}")
        samples = cut.where((F.col("label") == label) & _drawn(F.col("draw"), sample_pieces, counts[label]))
        dictionaries.append(_dictionary(sorted(samples.select("piece").toArrow()["piece"].to_pylist())))
    untuned = Quality(*dictionaries)
    measured = _map_texts(rows.select("label", "text"), lambda texts: untuned.measures(texts).tolist(), "measures",
                          "array<double>").toArrow()
    inputs = measured["measures"].combine_chunks().flatten().to_numpy().reshape(measured.num_rows, -1)
    return Quality(*dictionaries, _logistic(inputs, measured["label"].to_numpy(), shares))


def _drawn(hashed: Column, wanted: int, of: int) -> Column:
    """True for about ``wanted`` of ``of`` hash values."""
    return F.pmod(hashed, F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / of))


def _dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary, or, if there is too little text for that, use the text itself."""
    random.Random(0).shuffle(samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")


def _logistic(x: np.ndarray, y: np.ndarray, shares: dict[int, int]) -> tuple[float, ...]:
    """Fit by Newton steps with a small penalty; rows weigh as their label does among all labelled rows."""
    seen = {label: max(1, int((y == label).sum())) for label in (0, 1)}
    weight = np.where(y == 1, shares[1] / seen[1], shares[0] / seen[0])
    weight /= weight.mean()
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 1e-2 * w
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return tuple(map(float, w))


def score(docs: DataFrame, model: Quality, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id and score, from 0 to 1 and higher for better text, of every row of ``docs``.

    Null texts count as empty. Empty texts get the curve's value for no evidence. Repeated rows stay repeated.
    """
    return _map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model.scores, "score", "double")


def good_documents(docs: DataFrame, model: Quality, *, text: str = "text", least: float = LEAST_GOOD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``least``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield part.filter(pa.array(model.scores(part[text].to_pylist()) >= least))

    return docs.mapInArrow(keep, docs.schema)
