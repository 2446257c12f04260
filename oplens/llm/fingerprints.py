"""Fingerprints of texts that add up: a homomorphic multiset hash over paragraphs.

A paragraph is a line of text. It is hashed to a wide vector, and the
fingerprint of a text is the sum of its paragraphs' vectors, each lane modulo
a power of two. So the order of paragraphs does not matter, and a paragraph
can be added to or taken from a fingerprint without reading the text again.

A vector has two parts. Eight lanes hash the paragraph as a whole, which
tells texts apart. 128 lanes count, for each pair of neighbouring words, a
random bit; their differences estimate how many word pairs two texts share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lanes that hash whole paragraphs, each modulo 2**32.
WHOLE = 8
#: Hashes per word pair; each gives 64 lanes, held as 32 longs of two 32-bit counters.
PAIR_HASHES = 2
LOW = 0xFFFFFFFF
ONES = 0x0000000100000001
#: Every word together with the one after it, or alone at the end of a paragraph.
WORD_PAIRS = r"(?<!\S)(?=(\S+(?:\s+\S+)?))"


def fingerprints(df: DataFrame, keys: list[str], text: str, out: str = "fingerprint") -> DataFrame:
    """Return ``keys`` and ``out``, an array of longs, for each distinct value of ``keys``.

    The layout of ``out``: the number of word pairs, then the whole-paragraph
    lanes, then the counters. A null text counts as empty, and an empty text
    is one empty paragraph. Rows with equal keys are taken as parts of one
    text: their fingerprints are added. Other columns are ignored.
    """
    paragraphs = df.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).alias("_p"))
    whole = [F.xxhash64(F.lit(i), "_p").bitwiseAND(F.lit(LOW)).alias(f"_w{i}") for i in range(WHOLE)]
    pairs = (paragraphs.select(*keys, *whole, F.regexp_extract_all("_p", F.lit(WORD_PAIRS), F.lit(1)).alias("_pairs"))
             .select(*keys, *[f"_w{i}" for i in range(WHOLE)], F.posexplode_outer("_pairs").alias("_at", "_pair")))
    hashed = pairs.select(
        *keys, "_pair",
        *[F.when(F.coalesce("_at", F.lit(0)) == 0, F.col(f"_w{i}")).otherwise(0).alias(f"_w{i}") for i in range(WHOLE)],
        *[F.when(F.col("_pair").isNull(), 0).otherwise(F.xxhash64(F.lit(-1 - i), "_pair")).alias(f"_h{i}")
          for i in range(PAIR_HASHES)])
    sums = ([F.count("_pair")] + [F.sum(f"_w{i}") for i in range(WHOLE)]
            + [F.sum(F.shiftright(f"_h{i}", s).bitwiseAND(F.lit(ONES))) for i in range(PAIR_HASHES) for s in range(32)])
    named = [s.alias(f"_s{i}") for i, s in enumerate(sums)]
    return (hashed.groupBy(*keys).agg(*named)
            .select(*keys, _reduced(F.array(*[F.col(f"_s{i}") for i in range(len(sums))])).alias(out)))


def _reduced(lanes: Column) -> Column:
    """Take the whole-paragraph lanes modulo 2**32 again."""
    return F.transform(lanes, lambda x, i: F.when(i.between(1, WHOLE), x.bitwiseAND(F.lit(LOW))).otherwise(x))


def added(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of the paragraphs of both."""
    return _reduced(F.zip_with(a, b, lambda x, y: x + y))


def removed(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of the paragraphs of ``a`` without those of ``b``, all of which ``a`` must hold."""
    return _reduced(F.zip_with(a, b, lambda x, y: x - y))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hex digits; equal exactly when the fingerprints are."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of word pairs that two texts have in common, from 0 to 1.

    Equal fingerprints give 1. For others the standard error is about 0.1.
    """
    def squares(x: Column | str, y: Column | str | None = None) -> Column:
        # A lane of n random bits of which c are set stands for a sum of n signs, 2c - n.
        n = F.get(x, F.lit(0)) - (F.get(y, F.lit(0)) if y is not None else 0)
        packed = F.slice(x, 2 + WHOLE, 32 * PAIR_HASHES)
        lanes = [lambda v: v.bitwiseAND(F.lit(LOW)), lambda v: F.shiftrightunsigned(v, 32)]
        if y is None:
            terms = F.transform(packed, lambda v: reduce(Column.__add__, [F.pow(2 * f(v) - n, 2) for f in lanes]))
        else:
            terms = F.zip_with(packed, F.slice(y, 2 + WHOLE, 32 * PAIR_HASHES), lambda v, w: reduce(
                Column.__add__, [F.pow(2 * (f(v) - f(w)) - n, 2) for f in lanes]))
        return F.aggregate(terms, F.lit(0.0), lambda total, v: total + v)

    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    size = squares(a) + squares(b)
    shared = F.when(size == 0, 0.0).otherwise(1 - squares(a, b) / size)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))
