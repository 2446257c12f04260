import random
from collections import Counter

from oplens.llm import repeats

SCHEMA = "doc_id long, text string, n int, doc string"


def plain(texts):
    """Count every string of 400 bytes, and mark the bytes of those that occur twice."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 400] for r in raw for i in range(len(r) - 399))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - 399):
            if seen[r[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((len(r), sum(gone), sum(p == 0 and g == 1 for p, g in zip(b"\0" + gone, gone)), kept))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefé", k=rng.randrange(1, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared = [prose(120) for _ in range(5)]
    texts = [prose(rng.randrange(0, 300)) for _ in range(60)]
    texts += [prose(rng.randrange(40)) + s[rng.randrange(90):][:rng.randrange(390, 600)] + prose(rng.randrange(200)) for s in shared for _ in range(8)]
    texts += ["Orre " * 300, "Orre " * 80, "x" * 399, "x" * 400, "y" * 401, "ab" * 300 + prose(30), None, "", texts[3], texts[3]]
    texts += [shared[0] + shared[0], shared[1][:450] + "!" + shared[1][450:]]
    return texts


def check(spark, texts):
    df = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(df).collect()}
    want = plain(texts)
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        assert got[i] == w, (i, texts[i])


def test_against_all_strings(spark):
    for seed in (1, 2):
        check(spark, corpus(seed))


def test_phrases_with_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 3)
    check(spark, corpus(3))


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
