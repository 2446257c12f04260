"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplens.llm import (decontaminate, divergence, jaccard_join, mixing, pivot_index, quality, repeats, sharding,
                        token_files, warc)
from oplens.llm.frames import table
from oplens.session import new_work_dir


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, sources weighing 5, 2, 1 in turn."""
    plan = mixing.mix(table(spark, data_dir, "documents"))
    sizes = plan.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (plan.alias("p").join(sizes.alias("s"), F.expr("p.source <=> s.source"))
            .select("doc_id", "size", "source_size", "target", "taken", "p.source", "shard"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of all documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Quality:
    """Fit the quality classifier on the labelled documents that are not held out.

    Without any documents there is nothing to learn or to score, and the model is an empty one.
    """
    if docs.isEmpty():
        return quality.Quality(b"", b"")
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, known)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier learnt from labelled ones; tell good from bad ones."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score(docs, quality_model(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= quality.LEAST_GOOD, 1).otherwise(0).alias("predicted"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each lies."""
    return token_files.token_table(spark, table(spark, data_dir, "documents"), new_work_dir(spark, "tokens"),
                                   token_files.tokenizer_path())


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, equal ones as revisits, and report every record as read back."""
    path = new_work_dir(spark, "warc")
    warc.write(table(spark, data_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), path)
    return warc.page_records(warc.read(spark, path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near equal size, equal texts together."""
    return sharding.assign(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every passage of 400 bytes or more that occurs twice from all documents, and digest what is left."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, linked by 0.8 of their five-word shingles."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found, whole or edited, in every document."""
    return decontaminate.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine similarity of 0.9 or more; keep the first of every component."""
    found = pivot_index.near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the ten most typical terms of each."""
    return divergence.audit(table(spark, data_dir, "documents"))
