WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
sl AS (
  SELECT run_id,
         SUM(CASE WHEN stage = 'ingest' AND end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END) AS t_ingest_s,
         SUM(CASE WHEN stage = 'clean' AND end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END) AS t_clean_s,
         SUM(CASE WHEN stage = 'agg' AND end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END) AS t_agg_s,
         SUM(CASE WHEN stage = 'export' AND end_ts IS NOT NULL THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END) AS t_export_s,
         (epoch_us(MAX(end_ts)) - epoch_us(MIN(start_ts))) / 1e6 AS latency_total_s,
         COUNT(*) AS n_events
  FROM ev GROUP BY run_id
)
SELECT * FROM sl
