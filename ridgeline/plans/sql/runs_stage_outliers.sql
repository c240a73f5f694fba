WITH files AS (
  SELECT path, modified_at,
         regexp_replace(content, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,}\]])', '\1null\3', 'g') AS doc
  FROM run_files WHERE suffix(path, '.json')
),
docs AS (
  SELECT path, modified_at, doc,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM files
),
valid AS (
  SELECT * FROM docs
  WHERE keys IS NOT NULL AND list_contains(keys, 'stack')
    AND (list_contains(keys, 'latency_total_s') OR list_contains(keys, 'latency_sec'))
),
runs AS (
  SELECT replace(path, '\', '/') AS _file, modified_at,
         json_extract_string(doc, '$.run_id') AS run_id,
         json_extract_string(doc, '$.stack') AS stack,
         CASE WHEN coalesce(contains(lower(json_extract_string(doc, '$.dataset')), '10gb'), false)
                OR coalesce((CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.volume_gb_disk')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.volume_gb_disk')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.volume_gb_disk')) AS DOUBLE) END) >= 8.0, false) THEN '10gb' ELSE '1gb' END AS dataset_group
  FROM valid
),
labels AS (
  SELECT run_id, stack, dataset_group
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY modified_at DESC, _file DESC) AS rn
        FROM runs WHERE run_id IS NOT NULL) WHERE rn = 1
),
ev AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
durations AS (
  SELECT run_id, stage, SUM((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS duration_s
  FROM ev
  WHERE stage IN ('ingest', 'clean', 'agg', 'export') AND end_ts IS NOT NULL
  GROUP BY run_id, stage
),
labelled AS (
  SELECT d.run_id, l.dataset_group, l.stack, d.stage, d.duration_s
  FROM durations d JOIN labels l USING (run_id)
  WHERE l.stack IS NOT NULL
),
stats AS (
  SELECT dataset_group, stack, stage, COUNT(*) AS n, AVG(duration_s) AS mean_s,
         STDDEV_SAMP(duration_s) AS stddev_s
  FROM labelled GROUP BY dataset_group, stack, stage
)
SELECT x.run_id, x.dataset_group, x.stack, x.stage, x.duration_s, s.n, s.mean_s, s.stddev_s,
       (x.duration_s - s.mean_s) / s.stddev_s AS z_score
FROM labelled x JOIN stats s USING (dataset_group, stack, stage)
WHERE s.stddev_s > 0 AND abs((x.duration_s - s.mean_s) / s.stddev_s) > 3
