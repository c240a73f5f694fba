WITH s AS (SELECT * FROM run_summary
      WHERE dataset_group IS NOT NULL AND stack IS NOT NULL AND latency_total_s IS NOT NULL AND NOT isnan(latency_total_s))
SELECT dataset_group, stack, COUNT(*) AS n, AVG(latency_total_s) AS mean, stddev_samp(latency_total_s) AS stddev
FROM s GROUP BY 1, 2
