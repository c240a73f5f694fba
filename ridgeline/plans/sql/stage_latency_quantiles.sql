WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events)
SELECT stage, COUNT(*) AS n, quantile_cont((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6, 0.95) AS p95,
       quantile_cont((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6, 0.99) AS p99
FROM ev WHERE end_ts IS NOT NULL GROUP BY stage
