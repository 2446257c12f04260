WITH tagged AS (
  SELECT *, greatest(0, date_diff('microsecond', ts, TIMESTAMP '2040-03-16')) AS age,
         CASE WHEN regexp_matches(metric, '^(ads[.])?click_cost') THEN 1
              WHEN regexp_matches(metric, '[.](latency_ms|queue_depth)') THEN 2 ELSE 3 END AS rule
  FROM metric_points),
precise AS (
  SELECT *, CASE rule WHEN 1 THEN if(age >= 86400000000, 60, 3600) WHEN 2 THEN if(age >= 86400000000, 300, 60)
                 ELSE CASE WHEN age >= 86400000000 THEN 3600 WHEN age >= 3600000000 THEN 300 ELSE 60 END END AS precision_s
  FROM tagged)
SELECT metric, precision_s::INT AS precision_s, bucket, rule,
       CASE WHEN rule = 1 THEN min(value) ELSE max(value) END AS value, count(*) AS points
FROM (SELECT *, make_timestamp((epoch_us(ts) // (precision_s::BIGINT * 1000000)) * precision_s::BIGINT * 1000000) AS bucket FROM precise)
GROUP BY metric, precision_s, bucket, rule
