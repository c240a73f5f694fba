WITH ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events)
SELECT event_id, run_id, stage, (epoch_us(emitted_at) - epoch_us(coalesce(end_ts, start_ts))) / 1e6 AS delay_s
FROM ev WHERE (epoch_us(emitted_at) - epoch_us(coalesce(end_ts, start_ts))) / 1e6 > 3600
