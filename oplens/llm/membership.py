"""A filter of bounded size that tells which numbers are probably in a table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplens.llm.frames import stored

#: The filter has sixteen bits for each number, but no more than 8 MB.
MOST_BITS = 1 << 26


@dataclass(frozen=True)
class Filter:
    bits: int
    filled: np.ndarray

    def place(self, key: str) -> Column:
        """The place of a number or null in the filter, counted from 1."""
        return _place(key, self.bits)

    def present(self, at: pa.Array) -> np.ndarray:
        """Which of the places are filled."""
        at = at.to_numpy() - 1
        return self.filled[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def _place(key: str, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def members(df: DataFrame, key: str) -> Filter:
    """The filter over a column of a stored table."""
    bits = min(MOST_BITS, max(1 << 15, 1 << (16 * df.count()).bit_length()))
    filled = np.zeros(bits // 8, np.uint8)
    for row in (df.select(_place(key, bits).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("n"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator()):
        filled[(row.n - 1) * len(row.bits):row.n * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return Filter(bits, filled)


def without(docs: DataFrame, doc_id: str, removed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``removed``.

    Rows that are certainly not removed stay where they are; only the others are shuffled to be joined.
    """
    gone = stored(removed.toDF("_gone").distinct(), "removed")
    known = members(gone, "_gone")
    schema = docs.schema
    marked = docs.select(*docs.columns, known.place(doc_id).alias("_place"))

    def part(inside: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rest = batch.select(batch.schema.names[:-1])
                yield rest.filter(pa.array(known.present(batch["_place"]) == inside))
        return marked.mapInArrow(choose, schema)

    doubtful = part(True)
    return part(False).unionAll(doubtful.join(gone, doubtful[doc_id].eqNullSafe(gone["_gone"]), "left_anti"))
