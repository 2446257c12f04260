"""Mix document sources to target weights by apportioning equal blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplens.llm.frames import running_total, stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` in words to rows of (source, words).

    Sources ordered by code point, null last, take ``weights`` in turn. They
    divide ``share`` times all words by weight. A target stops at ``most``
    times its source's words, and the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    cycle = F.lit([float(w) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # In order of cap by weight, a source is full if the level that the rest would reach lies above its own.
    by_fill = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    ranked = (sources.withColumn("_weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
              .withColumn("_cap", F.col("words") * float(most))
              .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
              .withColumn("_left", F.sum("words").over(everything) * float(share) - F.coalesce(
                  F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.sum("_weight").over(
                  by_fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(everything)))
    return ranked.select("source", "words", F.when(F.col("_level").isNull(), F.col("_cap")).otherwise(
        F.least("_cap", F.col("_level") * F.col("_weight"))).alias("target"))


def quotas(targeted: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Apportion blocks to sources for every shard of the mix by the highest quotients.

    Sainte-Laguë: a source with k blocks so far claims the next one with its
    share / (2k + 1). The first i shards together hold the apportionment of
    their number of blocks, so every prefix of the mix keeps the weights.
    Returns source, words, target, block (words in a block), and upto, the
    source's blocks up to the end of each shard. Blocks shrink below
    ``block_words`` if the smallest source needs it to come near its target.
    """
    everything = Window.partitionBy()
    base = (targeted.withColumn("_total", F.sum("target").over(everything))
            .withColumn("_least", F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything))
            .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("_least") / 128)))
                        .cast("long"))
            .withColumn("_share", F.when(F.col("_total") > 0, F.col("target") / F.col("_total")).otherwise(0.0))
            .withColumn("_spread", F.count("*").over(everything) / 2 + 1))
    houses = base.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards)))).withColumn(
        "_blocks", F.round(F.col("_total") / F.col("block") * F.col("shard") / shards))
    # Rounding moves the total by half a block per source at most, which bounds each source's count from both sides.
    bounded = (houses
               .withColumn("_sure", F.floor(F.col("_share") * F.greatest(
                   F.col("_blocks") - F.col("_spread"), F.lit(0.0)) + 0.5).cast("long"))
               .withColumn("_most", F.floor(F.col("_share") * (F.col("_blocks") + F.col("_spread")) + 0.5).cast("long")))
    open_ = bounded.groupBy("shard").agg((F.first("_blocks") - F.sum("_sure")).alias("_open"))
    claims = (bounded.withColumn("_k", F.explode(F.sequence(F.col("_sure"), F.col("_most"))))
              .withColumn("_rank", F.row_number().over(Window.partitionBy("shard").orderBy(
                  (F.col("_share") / (2 * F.col("_k") + 1)).desc(), F.col("source").asc_nulls_last(), "_k")))
              .join(open_, "shard"))
    won = claims.groupBy("source", "words", "target", "block", "shard").agg(
        (F.first("_sure") + F.count(F.when((F.col("_rank") <= F.col("_open")) & (F.col("_share") > 0), 1))).alias("_n"))
    return won.groupBy("source", "words", "target", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("shard", "_n"))), lambda x: x["_n"]).alias("upto"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", *,
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, shards: int = 64,
        block_words: int = 1024, seed: int = 0) -> DataFrame:
    """Return doc_id, source, size, target, taken and shard for every row of ``docs``.

    ``size`` is the text's number of words (null: 0), ``taken`` how many words
    the mix takes, repeats counted, and ``shard`` where the first of them
    goes (null if none is taken). A source's documents, in an order drawn from ``seed``, are one
    stream cut into equal blocks; the mix takes as many blocks from its start
    as the source was given, going round again if needed. Only the documents
    at the end of that run are taken in part. An empty table gives no rows;
    a null source is a source; repeated rows each count.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    draw = F.xxhash64(F.col(doc_id), F.lit(seed))
    sized = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), key.alias("_key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("_draw"), F.shiftrightunsigned(draw, 52).alias("_bucket")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"))
    plan = quotas(targets(totals, list(weights), share, most), shards, block_words).withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    placed = running_total(sized, ["_key"], "_bucket", ["_draw", "doc_id", "size"], "size", "_start").join(plan, "_key")
    blocks, given = F.ceil(F.col("words") / F.col("block")), F.least(
        F.element_at("upto", -1), (F.ceil(F.col("words") / F.col("block")) * most).cast("long"))
    laps = F.when(blocks > 0, F.floor(given / blocks)).otherwise(0)
    rest = (given - laps * blocks) * F.col("block")

    def upto(position):
        return laps * position + F.least(position, rest)

    taken = (upto(F.col("_start") + F.col("size")) - upto(F.col("_start"))).cast("long")
    first = F.floor(F.col("_start") / F.col("block"))
    return placed.select("doc_id", "source", "size", "target", taken.alias("taken"), F.when(
        taken > 0, F.size(F.filter("upto", lambda n: n <= first))).alias("shard"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each as often as its words are taken, rounded.

    Texts without words weigh nothing in the mix and are kept once.
    """
    plan = mix(docs, doc_id, text, source, **options)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    copies = plan.groupBy(F.col("doc_id").alias("_id")).agg(F.max(times).alias("_times"))
    return (docs.join(copies, docs[doc_id].eqNullSafe(copies["_id"]))
            .where("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*[docs[c] for c in docs.columns]))
