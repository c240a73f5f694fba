WITH s AS (SELECT * FROM run_summary
      WHERE dataset_group IS NOT NULL AND stack IS NOT NULL AND latency_total_s IS NOT NULL AND NOT isnan(latency_total_s)),
m AS (SELECT dataset_group, stack, AVG(latency_total_s) AS mean FROM s GROUP BY 1, 2)
SELECT dataset_group, arg_min(stack, (mean, stack)) AS fastest_stack, MIN(mean) AS best_mean, COUNT(*) AS n_stacks
FROM m GROUP BY 1
