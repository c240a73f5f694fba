WITH s AS (SELECT * FROM run_summary
      WHERE dataset_group IS NOT NULL AND stack IS NOT NULL AND latency_total_s IS NOT NULL AND NOT isnan(latency_total_s))
SELECT dataset_group, stack, COUNT(*) AS n,
       AVG(t_ingest_s) AS mean_ingest_s, AVG(t_clean_s) AS mean_clean_s, AVG(t_agg_s) AS mean_agg_s, AVG(t_export_s) AS mean_export_s,
       SUM(t_ingest_s) / SUM(latency_total_s) AS share_ingest, SUM(t_clean_s) / SUM(latency_total_s) AS share_clean,
       SUM(t_agg_s) / SUM(latency_total_s) AS share_agg, SUM(t_export_s) / SUM(latency_total_s) AS share_export
FROM s WHERE t_ingest_s IS NOT NULL AND t_clean_s IS NOT NULL AND t_agg_s IS NOT NULL AND t_export_s IS NOT NULL
GROUP BY 1, 2
