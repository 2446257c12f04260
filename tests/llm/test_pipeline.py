"""All stages in turn over small tables. The texts are made up for the tests."""

import random

import corpus_pipeline
from tests.llm.test_quality import texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + " the river" * (i % 9 == 0) for i in range(n)) + "."


def write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_removes_what_it_should(spark, work_dir):
    taught = [(i, t, "en", "web", None, "clash") for i, (t, _) in enumerate(texts(900, 5))]
    labels = [(i, label, 0) for i, (_, label) in enumerate(texts(900, 5))]
    item = prose(1, 40)
    more = [(2000, prose(2)), (2001, prose(2)), (2002, prose(2) + " end"),     # two exact copies and a near one
            (2003, prose(3)), (2004, prose(4) + " " + item + " " + prose(5)),   # the second one holds a benchmark item
            (2005, None), (2006, "")]
    rows = taught + [(i, t, None, "web", None, None) for i, t in more] + [(2003, prose(3), None, "web", None, None)]
    labels += [(2000, 1, None), (None, 1, 0), (9999, 0, 0)]
    write(spark, work_dir, rows, labels, [(1, item), (2, None), (3, "")])
    kept = {r.doc_id for r in corpus_pipeline.run(spark, work_dir).collect()}
    assert {2000, 2003} <= kept and not kept & {2001, 2002, 2004}
    bad = {i for i, label, _ in labels[:900] if not label}
    assert len(kept & bad) < 0.03 * len(bad)


def test_empty_tables_give_no_rows(spark, work_dir):
    write(spark, work_dir, [], [], [])
    got = corpus_pipeline.run(spark, work_dir)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and got.count() == 0
