WITH ev AS (
  SELECT DISTINCT run_id, event_id, stage, start_ts, end_ts FROM stage_events WHERE run_id IS NOT NULL
),
stages(stage, pos) AS (VALUES ('setup', 1), ('ingest', 2), ('clean', 3), ('agg', 4), ('export', 5)),
runs AS (SELECT run_id, COUNT(*) AS n_events FROM ev GROUP BY run_id),
missing AS (
  SELECT r.run_id, string_agg(s.stage, ',' ORDER BY s.pos) AS stages
  FROM runs r CROSS JOIN stages s
  WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.run_id = r.run_id AND ev.stage = s.stage)
  GROUP BY r.run_id
),
open AS (
  SELECT run_id, string_agg(stage, ',' ORDER BY pos) AS stages FROM (
    SELECT DISTINCT ev.run_id, s.stage, s.pos FROM ev JOIN stages s USING (stage) WHERE ev.end_ts IS NULL
  ) GROUP BY run_id
)
SELECT r.run_id, r.n_events,
       m.stages AS missing_stages,
       o.stages AS open_stages
FROM runs r LEFT JOIN missing m USING (run_id) LEFT JOIN open o USING (run_id)
WHERE m.stages IS NOT NULL OR o.stages IS NOT NULL
