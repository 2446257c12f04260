import random

import pytest

import corpus_pipeline
from oplens.llm import quality
from oplens.llm.frames import table
from oplens.llm.queries import quality_scores


def texts(n, seed):
    """Made-up prose (label 1) and shouted or repeated words (label 0)."""
    rng = random.Random(seed)
    words = ["river", "stone", "walk", "evening", "under", "light", "slow", "garden", "the", "of", "and"]
    for i in range(n):
        line = [rng.choice(words) for _ in range(rng.randrange(8, 200))]
        yield (" ".join(line) + ".", 1) if i % 3 else (" ".join(w.upper() + "!!" for w in line), 0)


def fitted(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, label int")
    return quality.fit(df.drop("label"), df.drop("text"))


def test_scores_separate_held_out_texts(spark):
    model = fitted(spark, [*texts(900, 1), (None, 1), ("x", None), ("y", 7)])
    rows = [(i, t, y) for i, (t, y) in enumerate(texts(300, 2))]
    odd = [(1000, None, 9), (1001, "", 9), (1002, "long " * 200_000, 9), (None, "no id", 9)]
    got = quality.score(spark.createDataFrame(rows + odd, "doc_id int, text string, score int"), model).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(rows) + 4 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == y for i, _, y in rows) >= 0.97 * len(rows)
    assert scores[1000] == scores[1001]


def test_both_labels_are_needed(spark):
    with pytest.raises(ValueError):
        fitted(spark, [("a", 1)])


def test_held_out_accuracy_on_documents(spark, data_root):
    got = quality_scores(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = got.join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)


def test_the_pipeline_keeps_what_is_predicted_good(spark, data_root):
    path = f"{data_root}/sf0.1"
    kept = corpus_pipeline.good_documents(spark, table(spark, path, "documents"), path).select("doc_id").collect()
    good = quality_scores(spark, path).where("predicted = 1").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(r.doc_id for r in good)
