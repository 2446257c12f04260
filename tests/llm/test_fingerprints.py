from pyspark.sql import functions as F

from oplens.llm import fingerprints as fp


def prints(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, fingerprint string")
    return {r.id: r.fingerprint for r in fp.fingerprints(df, ["id"], "text").collect()}


def test_order_of_paragraphs_does_not_matter_but_every_character_does(spark):
    got = prints(spark, ["a b c\nd e", "d e\na b c", "a b c\nd f", "a b c\nd e\n", "a c b\nd e", "", None, "\n", "a b c\nd e"])
    assert got[0] == got[1] == got[8]
    assert got[5] == got[6]
    assert len({tuple(v) for v in got.values()}) == 6


def test_paragraphs_can_be_added_and_removed(spark):
    got = prints(spark, ["one two three\nfour five\nsix", "four five", "one two three\nsix"])
    df = spark.createDataFrame([(got[0], got[1], got[2])], "whole array<long>, part array<long>, rest array<long>")
    row = df.select((fp.removed("whole", "part") == F.col("rest")).alias("less"),
                    (fp.added("rest", "part") == F.col("whole")).alias("more")).first()
    assert row.less and row.more


def test_likeness_follows_the_share_of_common_word_pairs(spark):
    base = [f"w{i} v{i}" for i in range(400)]
    other = [f"x{i} y{i}" for i in range(400)]
    got = prints(spark, ["\n".join(base), "\n".join(base[:200] + other[200:]), "\n".join(other), "", "word " * 70000])
    df = spark.createDataFrame([(got[0], got[i]) for i in range(5)], "a array<long>, b array<long>")
    same, half, none, empty, long = [r[0] for r in df.select(fp.likeness("a", "b")).collect()]
    assert same == 1 and abs(half - 0.5) < 0.3 and none < 0.35 and half > none and empty < 0.35 and long < 0.35
