-- Metric points downsampled by age, with per-name rules, at 2040-03-16 00:00:00.
WITH p AS (
  SELECT metric, ts, value, greatest(epoch_us(TIMESTAMP '2040-03-16 00:00:00') - epoch_us(ts), 0) AS age_us,
         contains(metric, 'click_cost') AS cc
  FROM metric_points),
q AS (
  SELECT *, CASE WHEN cc THEN (CASE WHEN age_us < 86400000000 THEN 3600 ELSE 60 END)
                 ELSE (CASE WHEN age_us < 3600000000 THEN 60 WHEN age_us < 86400000000 THEN 300 ELSE 3600 END) END
            AS precision_s FROM p)
SELECT metric, CAST(precision_s AS INTEGER) AS precision_s,
       make_timestamp((epoch_us(ts) // (CAST(precision_s AS BIGINT) * 1000000)) * (CAST(precision_s AS BIGINT) * 1000000)) AS bucket,
       CASE WHEN bool_or(cc) THEN arg_min(value, (ts, value)) FILTER (WHERE value IS NOT NULL) ELSE max(value) END AS value,
       count(*) AS points
FROM q GROUP BY 1, 2, 3
