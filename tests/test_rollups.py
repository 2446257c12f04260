import datetime as dt

import pytest
from pyspark.sql import functions as F

from oplens.functions import states as S
from oplens.operators import rollups as R
from oplens.schema import ROLLUPS_BY_NAME
from tests.rows import A, B, H2, frame, golden_batches

T = dt.datetime.fromisoformat
MAX = 4294967295
N = None

EXPECTED = {
    "5m": [
        (A, T("2024-01-31 10:00:00"), 200, 425, 900, 750, 885, 3250, 8000, 6500, 7850, 1, 4),
        (A, T("2024-01-31 10:05:00"), 300, N, N, N, N, 2000, 2000, 2000, 2000, 1, 1),
        (A, T("2024-01-31 11:00:00"), 50, 60, 60, 60, 60, 0, 0, 0, 0, 0, 1),
        (B, T("2024-01-31 10:00:00"), N, N, N, N, N, MAX, MAX, MAX, MAX, 0, 1),
    ],
    "1h": [
        (A, T("2024-01-31 10:00:00"), 225, 425, 900, 750, 885, 3000, 8000, 6000, 7800, 2, 5),
        (A, T("2024-01-31 11:00:00"), 50, 60, 60, 60, 60, 0, 0, 0, 0, 0, 1),
        (B, T("2024-01-31 10:00:00"), N, N, N, N, N, MAX, MAX, MAX, MAX, 0, 1),
    ],
    "5m_per_op": [
        (A, T("2024-01-31 10:00:00"), "getUser", 3250, 6500, 7850, 1, 4),
        (A, T("2024-01-31 10:05:00"), H2, 2000, 2000, 2000, 1, 1),
        (A, T("2024-01-31 11:00:00"), "getUser", 0, 0, 0, 0, 1),
        (B, T("2024-01-31 10:00:00"), H2, MAX, MAX, MAX, 0, 1),
    ],
    "1h_per_op": [
        (A, T("2024-01-31 10:00:00"), "getUser", 3250, 6500, 7850, 1, 4),
        (A, T("2024-01-31 10:00:00"), H2, 2000, 2000, 2000, 1, 1),
        (A, T("2024-01-31 11:00:00"), "getUser", 0, 0, 0, 0, 1),
        (B, T("2024-01-31 10:00:00"), H2, MAX, MAX, MAX, 0, 1),
    ],
}


def _as_tuples(df):
    return sorted(tuple(r) for r in df.collect())


def _batched_states(spark, spec, mode, batches):
    out = None
    for rows in batches:
        st = R.build_states(frame(spark, rows), spec, mode)
        out = st if out is None else out.unionByName(st)
    return out


@pytest.mark.parametrize("name", ["5m", "1h", "5m_per_op", "1h_per_op"])
def test_golden_rows_exact_mode_from_three_batches(spark, name):
    spec = ROLLUPS_BY_NAME[name]
    states = _batched_states(spark, spec, S.EXACT, golden_batches())
    got = _as_tuples(R.finalize_rollup(states, spec, S.EXACT))
    want = sorted(EXPECTED[name])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:len(spec.keys)] == w[:len(spec.keys)]
        for a, b in zip(g[len(spec.keys):], w[len(spec.keys):]):
            assert (a is None and b is None) or a == pytest.approx(b)


@pytest.mark.parametrize("name", ["5m", "1h", "5m_per_op", "1h_per_op"])
def test_any_split_and_order_gives_one_shot_result(spark, name):
    spec = ROLLUPS_BY_NAME[name]
    rows = [r for b in golden_batches() for r in b]
    one_shot = _as_tuples(R.rollup(frame(spark, rows), name))
    for perm in [rows[::-1], rows[3:] + rows[:3]]:
        splits = [[r] for r in perm]
        states = _batched_states(spark, spec, S.EXACT, splits)
        assert _as_tuples(R.finalize_rollup(states, spec)) == one_shot


def test_compaction_changes_no_answer_and_is_idempotent(spark):
    spec = ROLLUPS_BY_NAME["1h"]
    states = _batched_states(spark, spec, S.EXACT, golden_batches())
    before = _as_tuples(R.finalize_rollup(states, spec))
    once = R.compact_states(states, spec)
    twice = R.compact_states(once, spec)
    assert once.where("measure IS NULL").groupBy(*spec.keys).count().where("count > 1").count() == 0
    assert _as_tuples(R.finalize_rollup(once, spec)) == before
    assert _as_tuples(R.finalize_rollup(twice, spec)) == before



@pytest.mark.parametrize("name", ["5m", "1h", "5m_per_op", "1h_per_op"])
def test_compaction_folds_repeated_values(spark, name):
    spec = ROLLUPS_BY_NAME[name]
    rows = [r for b in golden_batches() for r in b]
    states = _batched_states(spark, spec, S.EXACT, [[r] for r in rows] + [rows])
    once = R.compact_states(states, spec)
    assert once.groupBy(*spec.keys, "measure", "value").count().where("count > 1").count() == 0
    # Every row is in the states twice: once alone and once in the full batch.
    assert _as_tuples(R.finalize_rollup(once, spec)) == _as_tuples(R.rollup(frame(spark, rows + rows), name))

def test_five_minute_states_merged_to_hours_equal_hourly_rollup(spark):
    rows = [r for b in golden_batches() for r in b]
    df = frame(spark, rows)
    five = R.build_states(df, ROLLUPS_BY_NAME["5m"])
    spec = ROLLUPS_BY_NAME["5m"]
    hourly = R.finalize_states(R.merge_states(R.rebucket(five, spec, 3600), spec), spec)
    assert _as_tuples(hourly) == _as_tuples(R.rollup(df, "1h"))


def test_per_operation_counts_sum_to_project_counts(spark):
    rows = [r for b in golden_batches() for r in b]
    df = frame(spark, rows)
    per_op = R.rollup(df, "5m_per_op").groupBy("project_id", "time_bucket").agg(F.sum("count").alias("c"))
    proj = R.rollup(df, "5m").select("project_id", "time_bucket", F.col("count").alias("c"))
    assert _as_tuples(per_op) == _as_tuples(proj)


def _rank_ok(values, q, p):
    """q occurs in values and some rank r it spans satisfies |r - p*n| <= 0.01*n + 1."""
    vs = sorted(values)
    n = len(vs)
    if q not in vs:
        return False
    lo = vs.index(q) + 1
    hi = n - vs[::-1].index(q)
    target = p * n
    best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
    return best <= 0.01 * n + 1


def test_sketch_rank_error_after_merging_many_batches(spark):
    import random
    rnd = random.Random(7)
    # Made-up latencies: the smaller of two uniform draws, many repeats.
    values = [min(rnd.randint(1000, 9999), rnd.randint(1000, 9999)) for _ in range(60000)]
    rows = [(A, T("2024-01-31 10:00:00") + dt.timedelta(seconds=i % 3600), v, i % 17) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "project_id string, ts timestamp_ntz, latency long, b int")
    logs = df.select("project_id", F.col("ts").alias("timestamp"), F.lit(None).cast("string").alias("operation_name"),
                     F.lit("h").alias("parameterized_query_hash"), F.lit(None).cast("long").alias("request_size"),
                     F.lit(None).cast("long").alias("response_size"), "latency", F.lit(None).cast("string").alias("error"), "b")
    spec = ROLLUPS_BY_NAME["1h_per_op"]
    states = R.build_states(logs, spec, S.SKETCH, extra_keys=["b"]).drop("b")
    out = R.finalize_rollup(states, spec, S.SKETCH).collect()
    assert len(out) == 1
    assert out[0]["count"] == len(values)
    assert _rank_ok(values, out[0]["latency_p90"], 0.9)
    assert _rank_ok(values, out[0]["latency_p99"], 0.99)


def test_sketch_of_all_null_group_is_null(spark):
    rows = [r for b in golden_batches() for r in b]
    out = R.rollup(frame(spark, rows), "5m", S.SKETCH).where(F.col("project_id") == B).collect()
    assert out[0]["response_size_p90"] is None and out[0]["latency_p99"] == MAX


def test_quantiles_across_value_ranges_match_sorted_values(spark):
    import random

    from oplens.operators.quantiles import value_histogram_stats
    rnd = random.Random(3)
    # Made-up values: one wide group, one of two far values, one at a range's edge, one without values.
    groups = {"wide": [rnd.randrange(MAX + 1) for _ in range(3000)] + [7] * 500, "two": [0, MAX],
              "edge": [65535, 65536, 65536, 131072], "empty": [N, N], N: [5, N, 8]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v long")
    levels = [0.5, 0.9, 0.99]
    got = {r.g: r for r in value_histogram_stats(df, ["g"], "v", levels, with_errors=False).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        known = sorted(v for v in vs if v is not N)
        assert (got[g]["count"], got[g].n, got[g]["sum"], got[g].max) == (len(vs), len(known), sum(known), max(known, default=N))
        for i, p in enumerate(levels):
            if not known:
                assert got[g][f"q{i}"] is N
                continue
            at = p * (len(known) - 1)
            low, high = known[int(at)], known[min(int(at) + 1, len(known) - 1)]
            assert got[g][f"q{i}"] == pytest.approx(low + (at - int(at)) * (high - low))


def test_merging_states_broadcasts_nothing(spark, work_dir):
    R.build_states(frame(spark, [r for b in golden_batches() for r in b]), ROLLUPS_BY_NAME["1h"]).write.parquet(work_dir)
    merged = R.merge_states(spark.read.parquet(work_dir), ROLLUPS_BY_NAME["1h"])
    assert merged.count() == 3
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
