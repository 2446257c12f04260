"""Audit how the sources of each language differ in their words.

Every document becomes a sparse vector: how often it holds each term. Vectors
are summed per language and source inside the tasks that read the texts, so
only sums are shuffled. A language keeps the terms that enough of its
documents hold. Its vocabulary stays a table, however large it gets.

Terms get smoothed shares in whole billionths. Two sources are compared by the
triangular discrimination of their shares, summed over the language's whole
vocabulary. Only terms that one of them has need work: the rest all have the
same two shares. Arithmetic is in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplens.llm.frames import stored

#: Terms are runs of ASCII letters, in lower case, and of bytes above ASCII; every other byte separates them.
TERMS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Sums that a task remembers before it hands them on.
MOST_SUMS = 500_000
#: Share of a term that occurs ``{n}`` times among ``{of}`` terms, with two more for each of ``terms`` in the vocabulary.
SHARE = "(1 + (CAST(1000000000 AS DECIMAL(20, 0)) * ({n} + 2)) div ({of} + 2 * terms))"


def _apart(p: str, q: str) -> str:
    return f"((({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q})))"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for group, found in counts.items():
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group[0]] * n, pa.string()), pa.array([group[1]] * n, pa.string()),
                 pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                 pa.array([documents[group][t] for t in found], pa.int64())], ["lang", "source", "term", "n", "docs"])
        counts.clear()
        documents.clear()

    known = 0
    for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
        for *group, text in zip(*[batch[c].to_pylist() for c in ("lang", "source")], batch["text"].cast(pa.binary()).to_pylist()):
            vector = Counter(text.translate(TERMS).split())
            total = counts.setdefault(tuple(group), Counter())
            known -= len(total)
            total.update(vector)
            known += len(total)
            documents.setdefault(tuple(group), Counter()).update(vector.keys())
            if known > MOST_SUMS:
                yield from sums()
                known = 0
    yield from sums()


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return lang, source, term, n and total for each term of a source that ``min_docs`` documents of the language hold.

    ``n`` counts the term in the source, ``total`` in the language.
    """
    same = Window.partitionBy("lang", "term")
    return (docs.mapInArrow(_summed, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .select("lang", "source", "term", "n", F.sum("n").over(same).alias("total"), F.sum("docs").over(same).alias("_docs"))
            .where(F.col("_docs") >= min_docs).drop("_docs"))


def audit(docs: DataFrame, *, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 10,
          top: int = 10) -> DataFrame:
    """Return lang, source, part, item, value and rank: how far each source is from others, and its most typical terms.

    In part ``pair`` the item is another source of the language and the value
    their distance. In part ``term`` it is a term more frequent in the source
    than in the language, with its share of the distance between both; only
    ranks to ``top`` are kept. Ranks go by falling value, then by item.

    Nulls count as empty text, so rows without a language or source form groups
    of their own. A source without kept terms is compared all the same. In a
    language without kept terms all distances are 0. Repeated rows count as
    often as they occur. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for name, c in (("lang", lang), ("source", source), ("text", text))])
    counts = stored(term_counts(docs, min_docs), "term-counts")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = counts.groupBy("lang", "term").agg(F.first("total").alias("total")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left")
              .na.fill(0, ["size", "terms", "lang_size"]))
    # ``rest`` is the share of a term that the source does not have.
    groups = stored(groups.withColumn("rest", F.expr(f"CASE WHEN terms > 0 THEN {SHARE.format(n=0, of='size')} END")), "term-groups")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "rest", F.expr(SHARE.format(n="n", of="size")).alias("p"), F.expr(SHARE.format(n="total", of="lang_size")).alias("q"))
    shares = stored(shares, "term-shares")

    one, other = shares.alias("a"), shares.alias("b")
    both = (one.join(other, F.expr("a.lang = b.lang AND a.term = b.term AND a.source < b.source"))
            .groupBy("a.lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"))
            .agg(F.sum(F.expr(f"{_apart('a.p', 'b.p')} - {_apart('a.p', 'b.rest')} - {_apart('a.rest', 'b.p')} + {_apart('a.rest', 'b.rest')}"))
                 .alias("value")))
    # What a source's own terms add if the other one has none of them; terms with equal shares are counted together.
    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    alone = (shares.groupBy("lang", "source", "rest", "p").agg(F.count("*").alias("n")).join(others, "lang").where("source <> item")
             .groupBy("lang", "source", "item").agg(F.sum(F.expr(f"n * ({_apart('p', 'other_rest')} - {_apart('rest', 'other_rest')})")).alias("value")))
    neither = groups.join(others, "lang").where("source <> item").select(
        "lang", "source", "item", F.expr(f"CASE WHEN terms > 0 THEN terms * {_apart('rest', 'other_rest')} ELSE 0 END").alias("value"))
    turned = ["lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"]
    pairs = neither.unionAll(alone).unionAll(alone.select(*turned)).unionAll(both).unionAll(both.select(*turned))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(falling)).withColumn("part", F.lit("pair")).select(*columns)
            .unionAll(typical.withColumn("rank", F.row_number().over(falling)).where(F.col("rank") <= top)
                      .withColumn("part", F.lit("term")).select(*columns)))
