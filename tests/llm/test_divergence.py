import random
import re
from collections import Counter, defaultdict

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from oplens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def corpus():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ["", "é", "ß", "Q", "x-y", "z", "İ"]]
    rows = []
    for lang, sources, n in (("en", ["s1", "s2", None, "S"], 90), ("de", ["s1", "s3"], 40), (None, ["s1"], 12), ("few", ["a", "b"], 6)):
        for _ in range(n):
            text = " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(40)))
            rows.append((len(rows), text, lang, rng.choice(sources), 1, "x"))
    return rows + [rows[0], rows[0], (-1, None, "en", "mute", None, None), (-2, "1 2, 3!", "en", "mute", None, None), (-3, "A" * 5000, "", "s9", None, None)]


def plain(rows, min_docs=10, top=10):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        groups[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(c) for (x, s), c in groups.items() if x == lang}
        whole = shares(sum((c for (x, _), c in groups.items() if x == lang), Counter()))
        for s, p in own.items():
            parts = {"pair": [(sum(apart(p[t], q[t]) for t in kept), o) for o, q in own.items() if o != s],
                     "term": [(apart(p[t], whole[t]), t) for t in kept if groups[lang, s][t] and p[t] > whole[t]]}
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, v, i + 1) for i, (v, item) in enumerate(found) if part == "pair" or i < top]
    return sorted(out)


def test_against_plain_loops(spark):
    rows = corpus()
    got = divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_term_counts_equal_summed_count_vectors(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA).where("lang = 'en' AND source IS NOT NULL AND text IS NOT NULL")
    words = docs.select("source", F.regexp_extract_all(F.translate("text", "ABCDEFGHQ", "abcdefghq"), F.lit(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="vector", minDF=10, vocabSize=2**31 - 1).fit(words)
    want = Counter()
    for r in model.transform(words).collect():
        want.update({(r.source, model.vocabulary[i]): int(n) for i, n in zip(r.vector.indices, r.vector.values)})
    got = {(r.source, r.term): r.n for r in divergence.term_counts(docs.select("lang", "source", "text"), 10).collect()}
    assert got == want


def test_sums_are_handed_on_when_there_are_many(spark):
    text = " ".join(chr(0x4E00 + i % 20000) + "abcdefghij"[i // 20000] for i in range(100_000))
    rows = [(i, text + f" w{chr(97 + i)}", "en", f"s{i % 3}", 1, "x") for i in range(12)]
    got = divergence.term_counts(spark.createDataFrame(rows, SCHEMA).coalesce(1).select("lang", "source", "text"), 10)
    assert got.agg(F.count("*"), F.sum("n"), F.max("total"), F.min("total")).first()[:] == (300_000, 1_200_000, 12, 12)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
