"""Five sources in one store: each source's part equals what its own job loads."""

from pyspark.sql import functions as F

from oplens.functions import columns as C
from oplens.plans import jobs
from oplens.plans.tables import logs


def test_parts_and_totals_follow_the_single_sources(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = {(r.project_id, r.time_bucket): r for r in jobs.consolidate_sources(spark, d).collect()}
    errors = dict.fromkeys(got, 0)
    for source, rows in {"live": logs(spark, d), "exported": jobs.restore_exported_logs(spark, d),
                         "legacy": jobs.migrate_legacy_logs(spark, d)}.items():
        want = rows.groupBy("project_id", C.bucket_1h().alias("h")).agg(F.count(F.lit(1)).alias("n"), F.count("error").alias("e")).collect()
        assert {(r.project_id, r.h): r.n for r in want} == {k: r[source] for k, r in got.items() if r[source]}
        for r in want:
            errors[r.project_id, r.h] += r.e
    generated = {(r.project_id, r.time_bucket): r["count"] for r in jobs.load_generated_logs(spark, d).collect()}
    assert generated == {k: r.generated for k, r in got.items() if r.generated}
    report = jobs.bulk_load_csv(spark, d).where("accepted").agg(F.sum(F.col("rows") - F.col("bad_rows"))).first()[0]
    assert (report or 0) == sum(r.batch for r in got.values())
    for k, r in got.items():
        assert r["count"] == r.live + r.batch + r.generated + r.exported + r.legacy
        assert r.generated or r.batch or r.err_count == errors[k]
