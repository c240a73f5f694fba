WITH s AS (
  SELECT stack, ln(volume_gb_disk) AS x, ln(latency_total_s) AS y FROM run_summary
  WHERE isfinite(volume_gb_disk) AND volume_gb_disk > 0 AND isfinite(latency_total_s) AND latency_total_s > 0
),
means AS (SELECT stack, COUNT(*) AS n, AVG(x) AS mx, AVG(y) AS my FROM s GROUP BY stack),
slopes AS (
  SELECT m.stack, ANY_VALUE(n) AS n, ANY_VALUE(mx) AS mx, ANY_VALUE(my) AS my,
         CASE WHEN COUNT(DISTINCT x) > 1 THEN SUM((x - mx) * (y - my)) / SUM((x - mx) * (x - mx)) END AS slope
  FROM s JOIN means m ON s.stack = m.stack GROUP BY m.stack
),
a AS (SELECT * FROM slopes WHERE stack = 'duckdb'),
b AS (SELECT * FROM slopes WHERE stack = 'spark')
SELECT COALESCE(a.n, 0) AS n_a, a.slope AS exponent_a, exp(a.my + a.slope * (ln(100) - a.mx)) AS latency_100gb_a,
       COALESCE(b.n, 0) AS n_b, b.slope AS exponent_b, exp(b.my + b.slope * (ln(100) - b.mx)) AS latency_100gb_b,
       CASE WHEN a.slope <> b.slope
            THEN exp((a.my - a.slope * a.mx - b.my + b.slope * b.mx) / (b.slope - a.slope)) END AS crossover_gb
FROM (SELECT 1) one LEFT JOIN a ON TRUE LEFT JOIN b ON TRUE
