import random
import zlib
from collections import Counter, defaultdict

from oplens.llm import sharding

SCHEMA = "doc_id long, text string, shard string, bytes int, part int"


def rows():
    rng = random.Random(3)
    texts = [f"text {i} " * rng.randrange(1, 60) for i in range(6000)]
    texts += [t for t in texts[:400] for _ in range(rng.randrange(1, 4))] + ["a large group " * 20] * 2500 + [None, "", None, "é" * 3000]
    return [(i, t, "x", 1, None) for i, t in enumerate(texts)]


def test_sizes_are_even_slots_gapless_and_equal_texts_together(spark):
    data = rows()
    got = {r.doc_id: r for r in sharding.assign(spark.createDataFrame(data, SCHEMA)).collect()}
    assert len(got) == len(data)
    loads, slots, where = Counter(), defaultdict(list), defaultdict(Counter)
    for i, text, *_ in data:
        raw = (text or "").encode()
        assert got[i].size == len(raw) + 8 and got[i].text_crc32 == zlib.crc32(raw)
        loads[got[i].shard] += len(raw) + 8
        slots[got[i].shard].append(got[i].slot)
        where[raw][got[i].shard] += 1
    assert set(loads) == set(range(24))
    assert max(loads.values()) < 1.03 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = [w for raw, w in where.items() if sum(w.values()) > 1 and len(raw) < 5000]
    assert sum(len(w) == 1 for w in groups) >= 0.97 * len(groups)


def spread(spark, texts):
    """The shards of each text's copies, and the bytes in each shard."""
    data = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    where, loads = defaultdict(set), Counter()
    for r in sharding.assign(spark.createDataFrame(data, SCHEMA)).collect():
        where[texts[r.doc_id]].add(r.shard)
        loads[r.shard] += r.size
    return where, loads


def test_large_groups_are_split_only_where_no_shard_has_room(spark):
    # A shard has room for 1000 documents: made-up groups of a half, a fifth and two and a half shards.
    copies = {"half of one": 500, "fifth of 1": 200, "two & half": 2500}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"{i:010}" for i in range(24_000 - sum(copies.values()))]
    where, loads = spread(spark, texts)
    assert [len(where[t]) for t in copies] == [1, 1, 3]
    assert len(loads) == 24 and max(loads.values()) < 1.03 * min(loads.values())


def test_texts_that_all_occur_twice_stay_together(spark):
    rng = random.Random(4)
    texts = [f"text {i} " * rng.randrange(1, 60) for i in range(5000)]
    where, loads = spread(spark, texts * 2)
    assert all(len(shards) == 1 for shards in where.values())
    assert len(loads) == 24 and max(loads.values()) < 1.03 * min(loads.values())


def test_propagation_respects_room(spark):
    pieces = spark.createDataFrame([(f"g{i}", h, h, 10) for i in range(40) for h in range(4)], "group string, home int, shard int, bytes long")
    done = sharding.propagate(pieces, [0, 0, 0, 1000], 450, 6).collect()
    loads = Counter()
    for r in done:
        loads[r.shard] += r.bytes
    assert len(done) == 160 and all(loads[s] <= 450 for s in range(3)) and loads[3] <= 400
    cut = Counter(r.group for r in {(r.group, r.shard): r for r in done}.values())
    assert sum(n == 1 for n in cut.values()) > 5


def test_few_and_no_rows(spark):
    assert sharding.assign(spark.createDataFrame([], SCHEMA)).count() == 0
    assert sharding.assign(spark.createDataFrame([(1, "a", None, None, None), (1, "a", None, None, None), (None, None, None, None, None)], SCHEMA)).count() == 3
