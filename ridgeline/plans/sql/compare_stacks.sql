WITH s AS (SELECT * FROM run_summary
      WHERE dataset_group IS NOT NULL AND stack IS NOT NULL AND latency_total_s IS NOT NULL AND NOT isnan(latency_total_s)),
m AS (SELECT dataset_group, stack, COUNT(*) AS n, AVG(latency_total_s) AS mean, stddev_samp(latency_total_s) AS stddev
      FROM s GROUP BY 1, 2),
src AS (SELECT row_number() OVER () AS id, *, CAST(n - 1 AS DOUBLE) AS dof FROM m WHERE n >= 2),
t0 AS (
  SELECT *, 1.959963984540054 * (1 + (1.959963984540054 * 1.959963984540054 + 1) / (4 * dof)) AS tq FROM src
),
g0 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t0, range(0, 2001) r(i) GROUP BY id
),
t1 AS (
  SELECT t0.* REPLACE (t0.tq - (g0.cdf - 0.975)
         / (exp(lgamma((g0.dof + 1) / 2) - lgamma(g0.dof / 2)) / sqrt(g0.dof * pi())
            * pow(1 + g0.tq * g0.tq / g0.dof, -(g0.dof + 1) / 2)) AS tq)
  FROM t0 JOIN g0 ON g0.id = t0.id
),
g1 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t1, range(0, 2001) r(i) GROUP BY id
),
t2 AS (
  SELECT t1.* REPLACE (t1.tq - (g1.cdf - 0.975)
         / (exp(lgamma((g1.dof + 1) / 2) - lgamma(g1.dof / 2)) / sqrt(g1.dof * pi())
            * pow(1 + g1.tq * g1.tq / g1.dof, -(g1.dof + 1) / 2)) AS tq)
  FROM t1 JOIN g1 ON g1.id = t1.id
),
g2 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t2, range(0, 2001) r(i) GROUP BY id
),
t3 AS (
  SELECT t2.* REPLACE (t2.tq - (g2.cdf - 0.975)
         / (exp(lgamma((g2.dof + 1) / 2) - lgamma(g2.dof / 2)) / sqrt(g2.dof * pi())
            * pow(1 + g2.tq * g2.tq / g2.dof, -(g2.dof + 1) / 2)) AS tq)
  FROM t2 JOIN g2 ON g2.id = t2.id
),
g3 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t3, range(0, 2001) r(i) GROUP BY id
),
t4 AS (
  SELECT t3.* REPLACE (t3.tq - (g3.cdf - 0.975)
         / (exp(lgamma((g3.dof + 1) / 2) - lgamma(g3.dof / 2)) / sqrt(g3.dof * pi())
            * pow(1 + g3.tq * g3.tq / g3.dof, -(g3.dof + 1) / 2)) AS tq)
  FROM t3 JOIN g3 ON g3.id = t3.id
),
g4 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t4, range(0, 2001) r(i) GROUP BY id
),
t5 AS (
  SELECT t4.* REPLACE (t4.tq - (g4.cdf - 0.975)
         / (exp(lgamma((g4.dof + 1) / 2) - lgamma(g4.dof / 2)) / sqrt(g4.dof * pi())
            * pow(1 + g4.tq * g4.tq / g4.dof, -(g4.dof + 1) / 2)) AS tq)
  FROM t4 JOIN g4 ON g4.id = t4.id
),
g5 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t5, range(0, 2001) r(i) GROUP BY id
),
t6 AS (
  SELECT t5.* REPLACE (t5.tq - (g5.cdf - 0.975)
         / (exp(lgamma((g5.dof + 1) / 2) - lgamma(g5.dof / 2)) / sqrt(g5.dof * pi())
            * pow(1 + g5.tq * g5.tq / g5.dof, -(g5.dof + 1) / 2)) AS tq)
  FROM t5 JOIN g5 ON g5.id = t5.id
),
g6 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t6, range(0, 2001) r(i) GROUP BY id
),
t7 AS (
  SELECT t6.* REPLACE (t6.tq - (g6.cdf - 0.975)
         / (exp(lgamma((g6.dof + 1) / 2) - lgamma(g6.dof / 2)) / sqrt(g6.dof * pi())
            * pow(1 + g6.tq * g6.tq / g6.dof, -(g6.dof + 1) / 2)) AS tq)
  FROM t6 JOIN g6 ON g6.id = t6.id
),
g7 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t7, range(0, 2001) r(i) GROUP BY id
),
t8 AS (
  SELECT t7.* REPLACE (t7.tq - (g7.cdf - 0.975)
         / (exp(lgamma((g7.dof + 1) / 2) - lgamma(g7.dof / 2)) / sqrt(g7.dof * pi())
            * pow(1 + g7.tq * g7.tq / g7.dof, -(g7.dof + 1) / 2)) AS tq)
  FROM t7 JOIN g7 ON g7.id = t7.id
),
g8 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t8, range(0, 2001) r(i) GROUP BY id
),
t9 AS (
  SELECT t8.* REPLACE (t8.tq - (g8.cdf - 0.975)
         / (exp(lgamma((g8.dof + 1) / 2) - lgamma(g8.dof / 2)) / sqrt(g8.dof * pi())
            * pow(1 + g8.tq * g8.tq / g8.dof, -(g8.dof + 1) / 2)) AS tq)
  FROM t8 JOIN g8 ON g8.id = t8.id
),
g9 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t9, range(0, 2001) r(i) GROUP BY id
),
t10 AS (
  SELECT t9.* REPLACE (t9.tq - (g9.cdf - 0.975)
         / (exp(lgamma((g9.dof + 1) / 2) - lgamma(g9.dof / 2)) / sqrt(g9.dof * pi())
            * pow(1 + g9.tq * g9.tq / g9.dof, -(g9.dof + 1) / 2)) AS tq)
  FROM t9 JOIN g9 ON g9.id = t9.id
),
g10 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t10, range(0, 2001) r(i) GROUP BY id
),
t11 AS (
  SELECT t10.* REPLACE (t10.tq - (g10.cdf - 0.975)
         / (exp(lgamma((g10.dof + 1) / 2) - lgamma(g10.dof / 2)) / sqrt(g10.dof * pi())
            * pow(1 + g10.tq * g10.tq / g10.dof, -(g10.dof + 1) / 2)) AS tq)
  FROM t10 JOIN g10 ON g10.id = t10.id
),
g11 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t11, range(0, 2001) r(i) GROUP BY id
),
t12 AS (
  SELECT t11.* REPLACE (t11.tq - (g11.cdf - 0.975)
         / (exp(lgamma((g11.dof + 1) / 2) - lgamma(g11.dof / 2)) / sqrt(g11.dof * pi())
            * pow(1 + g11.tq * g11.tq / g11.dof, -(g11.dof + 1) / 2)) AS tq)
  FROM t11 JOIN g11 ON g11.id = t11.id
),
g12 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t12, range(0, 2001) r(i) GROUP BY id
),
t13 AS (
  SELECT t12.* REPLACE (t12.tq - (g12.cdf - 0.975)
         / (exp(lgamma((g12.dof + 1) / 2) - lgamma(g12.dof / 2)) / sqrt(g12.dof * pi())
            * pow(1 + g12.tq * g12.tq / g12.dof, -(g12.dof + 1) / 2)) AS tq)
  FROM t12 JOIN g12 ON g12.id = t12.id
),
g13 AS (
  SELECT id, MIN(tq) AS tq, MIN(dof) AS dof,
         0.5 + exp(lgamma((MIN(dof) + 1) / 2) - lgamma(MIN(dof) / 2)) / sqrt(pi())
             * (atan(MIN(tq) / sqrt(MIN(dof))) / 2000.0) / 3
             * SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(atan(tq / sqrt(dof)) * i / 2000.0), dof - 1)) AS cdf
  FROM t13, range(0, 2001) r(i) GROUP BY id
),
t14 AS (
  SELECT t13.* REPLACE (t13.tq - (g13.cdf - 0.975)
         / (exp(lgamma((g13.dof + 1) / 2) - lgamma(g13.dof / 2)) / sqrt(g13.dof * pi())
            * pow(1 + g13.tq * g13.tq / g13.dof, -(g13.dof + 1) / 2)) AS tq)
  FROM t13 JOIN g13 ON g13.id = t13.id
),
ci AS (
  SELECT m.dataset_group, m.stack, m.n, m.mean,
         CASE WHEN m.n >= 2 THEN m.stddev END AS stddev, t.tq AS t_crit,
         m.mean - t.tq * m.stddev / sqrt(m.n) AS ci_low, m.mean + t.tq * m.stddev / sqrt(m.n) AS ci_high
  FROM m LEFT JOIN t14 t ON t.dataset_group = m.dataset_group AND t.stack = m.stack
),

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
),
test AS (
  SELECT tt.dataset_group, tstat AS t, CAST(dof AS BIGINT) AS dof, p.p_value,
         CASE WHEN tstat IS NOT NULL THEN p.p_value < 0.05 END AS significant
  FROM tt LEFT JOIN p ON p.dataset_group = tt.dataset_group
)
SELECT test.dataset_group, a.n AS n_a, a.mean AS mean_a, a.ci_low AS ci_low_a, a.ci_high AS ci_high_a,
       b.n AS n_b, b.mean AS mean_b, b.ci_low AS ci_low_b, b.ci_high AS ci_high_b,
       test.t, test.dof, test.p_value, test.significant,
       CASE WHEN a.mean < b.mean THEN 'duckdb' WHEN b.mean < a.mean THEN 'spark' END AS faster,
       CASE WHEN a.mean <> b.mean THEN greatest(a.mean, b.mean) / least(a.mean, b.mean) END AS speedup
FROM test LEFT JOIN ci a ON a.dataset_group = test.dataset_group AND a.stack = 'duckdb'
          LEFT JOIN ci b ON b.dataset_group = test.dataset_group AND b.stack = 'spark'
