"""From raw documents to token files: judge quality, drop near duplicates and benchmark leaks, mix sources, encode.

``run`` applies the stages in turn. Each one is written as Parquet before the next reads it, so a stage that
fails can start again from the last one that was completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oplens.llm import decontaminate, jaccard_join, membership, mixing, quality, queries, token_files
from oplens.llm.frames import stored, table
from oplens.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones, does not reject."""
    model = queries.quality_model(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of every class of near duplicates."""
    classes = jaccard_join.near_duplicates(docs)
    return membership.without(docs, "doc_id", classes.where("doc_id <> class_id").select("doc_id"))


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or edited."""
    return membership.without(docs, "doc_id", decontaminate.leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, twice at most."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files; return where each lies."""
    return token_files.token_table(spark, docs, new_work_dir(spark, "tokens"), token_files.tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mix", mixed_documents),
    ("token files", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the result of the last."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
