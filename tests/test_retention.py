import datetime as dt

from pyspark.sql import functions as F

from oplens.functions import columns as C
from oplens.operators.retention import downsample_by_age

T = dt.datetime.fromisoformat


def test_calendar_month_and_day_expiry(spark):
    as_of = "2024-02-29 12:00:00"
    cases = [("2024-01-29 12:00:00", "1 MONTH", False), ("2024-01-29 23:00:00", "1 MONTH", True),
             ("2024-01-30 01:00:00", "1 MONTH", False), ("2024-01-31 13:00:00", "1 MONTH", True),
             ("2024-02-28 12:00:00", "1 DAY", False), ("2024-02-28 12:05:00", "1 DAY", True)]
    for ts, ttl, kept in cases:
        df = spark.createDataFrame([(T(ts),)], "ts timestamp_ntz")
        assert df.select(C.is_kept("ts", ttl, as_of)).first()[0] is kept, (ts, ttl)


def test_bucket_edges(spark):
    df = spark.createDataFrame([(T("2040-02-15 10:04:59"),), (T("2040-02-15 10:05:00"),), (T("1969-12-31 23:59:59"),)],
                               "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(C.bucket_5m("ts"), C.bucket_1h("ts")).collect()]
    assert got == [(T("2040-02-15 10:00:00"), T("2040-02-15 10:00:00")),
                   (T("2040-02-15 10:05:00"), T("2040-02-15 10:00:00")),
                   (T("1969-12-31 23:55:00"), T("1969-12-31 23:00:00"))]


def test_downsample_rules(spark):
    as_of = "2040-03-16 00:00:00"
    # Made-up metric points in the three age tiers.
    pts = [("api_latency", T("2040-03-15 23:59:10"), 1.0), ("api_latency", T("2040-03-15 23:59:50"), 3.0),
           ("api_latency", T("2040-03-15 20:01:00"), 5.0), ("api_latency", T("2040-03-15 20:04:00"), None),
           ("api_latency", T("2040-03-13 05:10:00"), 2.0), ("api_latency", T("2040-03-13 05:50:00"), 7.0),
           ("ad_click_cost", T("2040-03-15 20:01:00"), None), ("ad_click_cost", T("2040-03-15 20:30:00"), 4.0),
           ("ad_click_cost", T("2040-03-13 05:10:30"), 9.0), ("Ad_Click_Cost", T("2040-03-15 23:59:59"), 8.0)]
    df = spark.createDataFrame(pts, "metric string, ts timestamp_ntz, value double")
    got = {(r.metric, r.precision_s, r.bucket): (r.value, r.points) for r in downsample_by_age(df, as_of).collect()}
    assert got[("api_latency", 60, T("2040-03-15 23:59:00"))] == (3.0, 2)
    assert got[("api_latency", 300, T("2040-03-15 20:00:00"))] == (5.0, 2)
    assert got[("api_latency", 3600, T("2040-03-13 05:00:00"))] == (7.0, 2)
    assert got[("ad_click_cost", 3600, T("2040-03-15 20:00:00"))] == (4.0, 2)
    assert got[("ad_click_cost", 60, T("2040-03-13 05:10:00"))] == (9.0, 1)
    assert got[("Ad_Click_Cost", 60, T("2040-03-15 23:59:00"))] == (8.0, 1)
