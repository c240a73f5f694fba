WITH s AS (SELECT * FROM run_summary
      WHERE dataset_group IS NOT NULL AND stack IS NOT NULL AND latency_total_s IS NOT NULL AND NOT isnan(latency_total_s)),
g AS (
  SELECT dataset_group,
         COUNT(*) FILTER (WHERE stack = 'duckdb') AS n_a, COUNT(*) FILTER (WHERE stack = 'spark') AS n_b,
         AVG(latency_total_s) FILTER (WHERE stack = 'duckdb') AS mean_a, AVG(latency_total_s) FILTER (WHERE stack = 'spark') AS mean_b,
         var_samp(latency_total_s) FILTER (WHERE stack = 'duckdb') AS var_a, var_samp(latency_total_s) FILTER (WHERE stack = 'spark') AS var_b
  FROM s WHERE stack IN ('duckdb', 'spark') GROUP BY 1
),
t AS (
  SELECT *, CASE WHEN n_a >= 2 AND n_b >= 2 THEN n_a + n_b - 2 END AS dof,
         ((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) AS s2
  FROM g
),
tt AS (
  SELECT *, CASE WHEN dof IS NOT NULL AND s2 > 0 THEN (mean_a - mean_b) / sqrt(s2 * (1.0 / n_a + 1.0 / n_b)) END AS tstat FROM t
),
grid AS (
  SELECT dataset_group, i,
         atan(abs(tstat) / sqrt(dof)) + (pi() / 2 - atan(abs(tstat) / sqrt(dof))) * i / 2000.0 AS x,
         (pi() / 2 - atan(abs(tstat) / sqrt(dof))) / 2000.0 AS h,
         CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w,
         dof
  FROM tt, range(0, 2001) r(i) WHERE tstat IS NOT NULL
),
p AS (
  SELECT dataset_group,
         2 * exp(lgamma((MIN(dof) + 1) / 2.0) - lgamma(MIN(dof) / 2.0)) / sqrt(pi())
           * MIN(h) / 3 * SUM(w * pow(cos(x), dof - 1)) AS p_value
  FROM grid GROUP BY dataset_group
)
SELECT tt.dataset_group, n_a, n_b, mean_a, mean_b, tstat AS t, CAST(dof AS BIGINT) AS dof, p.p_value,
       CASE WHEN tstat IS NOT NULL THEN p.p_value < 0.05 END AS significant
FROM tt LEFT JOIN p ON p.dataset_group = tt.dataset_group
