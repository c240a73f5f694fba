WITH s AS (SELECT * FROM run_summary
      WHERE dataset_group IS NOT NULL AND stack IS NOT NULL AND latency_total_s IS NOT NULL AND NOT isnan(latency_total_s)),
k0 AS (SELECT dataset_group, stack, latency_total_s AS x, true AS kept FROM s),
r0 AS (SELECT DISTINCT dataset_group, stack, 0 AS rounds FROM s),
st0 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k0 WHERE kept GROUP BY 1, 2
),
k1 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k0 k LEFT JOIN st0 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r1 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k0 a JOIN k1 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r0 r
),
st1 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k1 WHERE kept GROUP BY 1, 2
),
k2 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k1 k LEFT JOIN st1 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r2 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k1 a JOIN k2 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r1 r
),
st2 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k2 WHERE kept GROUP BY 1, 2
),
k3 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k2 k LEFT JOIN st2 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r3 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k2 a JOIN k3 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r2 r
),
st3 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k3 WHERE kept GROUP BY 1, 2
),
k4 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k3 k LEFT JOIN st3 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r4 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k3 a JOIN k4 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r3 r
),
st4 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k4 WHERE kept GROUP BY 1, 2
),
k5 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k4 k LEFT JOIN st4 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r5 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k4 a JOIN k5 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r4 r
),
st5 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k5 WHERE kept GROUP BY 1, 2
),
k6 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k5 k LEFT JOIN st5 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r6 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k5 a JOIN k6 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r5 r
),
st6 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k6 WHERE kept GROUP BY 1, 2
),
k7 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k6 k LEFT JOIN st6 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r7 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k6 a JOIN k7 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r6 r
),
st7 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k7 WHERE kept GROUP BY 1, 2
),
k8 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k7 k LEFT JOIN st7 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r8 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k7 a JOIN k8 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r7 r
),
st8 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k8 WHERE kept GROUP BY 1, 2
),
k9 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k8 k LEFT JOIN st8 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r9 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k8 a JOIN k9 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r8 r
),
st9 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k9 WHERE kept GROUP BY 1, 2
),
k10 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k9 k LEFT JOIN st9 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r10 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k9 a JOIN k10 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r9 r
),
st10 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k10 WHERE kept GROUP BY 1, 2
),
k11 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k10 k LEFT JOIN st10 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r11 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k10 a JOIN k11 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r10 r
),
st11 AS (
  SELECT dataset_group, stack, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS sd FROM k11 WHERE kept GROUP BY 1, 2
),
k12 AS (
  SELECT k.dataset_group, k.stack, k.x,
         k.kept AND NOT coalesce(st.n >= 3 AND abs(k.x - st.m) > 3 * st.sd, false) AS kept
  FROM k11 k LEFT JOIN st11 st ON st.dataset_group = k.dataset_group AND st.stack = k.stack
),
r12 AS (
  SELECT r.dataset_group, r.stack,
         r.rounds + CASE WHEN EXISTS (SELECT 1 FROM k11 a JOIN k12 b ON a.dataset_group = b.dataset_group
                                       AND a.stack = b.stack AND a.x = b.x AND a.kept AND NOT b.kept
                                       WHERE a.dataset_group = r.dataset_group AND a.stack = r.stack)
                         THEN 1 ELSE 0 END AS rounds
  FROM r11 r
)
SELECT k.dataset_group, k.stack, COUNT(*) AS n_initial, COUNT(*) FILTER (WHERE kept) AS n_kept,
       CAST(MIN(r.rounds) AS INTEGER) AS rounds,
       AVG(x) FILTER (WHERE kept) AS mean, stddev_samp(x) FILTER (WHERE kept) AS stddev
FROM k12 k JOIN r12 r ON r.dataset_group = k.dataset_group AND r.stack = k.stack
GROUP BY 1, 2
