WITH files AS (
  SELECT path, modified_at,
         regexp_replace(content, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,}\]])', '\1null\3', 'g') AS doc
  FROM run_files WHERE suffix(path, '.json')
),
docs AS (
  SELECT path, modified_at, doc, json_valid(doc) AS is_json,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM files
),
valid AS (SELECT * FROM docs WHERE CASE WHEN NOT is_json THEN 'invalid_json'
            WHEN keys IS NULL THEN 'not_object'
            WHEN NOT list_contains(keys, 'stack') THEN 'no_stack_key'
            WHEN NOT (list_contains(keys, 'latency_total_s') OR list_contains(keys, 'latency_sec')) THEN 'no_latency_key'
            ELSE 'valid' END = 'valid'),
runs AS (
  SELECT replace(path, '\', '/') AS _file,
         json_extract_string(doc, '$.run_id') AS run_id,
         TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMPTZ) AS timestamp,
         json_extract_string(doc, '$.stack') AS stack,
         json_extract_string(doc, '$.dataset') AS dataset,
         CASE WHEN coalesce(contains(lower(json_extract_string(doc, '$.dataset')), '10gb'), false)
                OR coalesce((CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.volume_gb_disk')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.volume_gb_disk')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.volume_gb_disk')) AS DOUBLE) END) >= 8.0, false) THEN '10gb' ELSE '1gb' END AS dataset_group,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.volume_gb_disk')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.volume_gb_disk')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.volume_gb_disk')) AS DOUBLE) END AS volume_gb_disk,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.t_ingest_s')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.t_ingest_s')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.t_ingest_s')) AS DOUBLE) END AS t_ingest_s,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.t_clean_s')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.t_clean_s')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.t_clean_s')) AS DOUBLE) END AS t_clean_s,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.t_agg_s')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.t_agg_s')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.t_agg_s')) AS DOUBLE) END AS t_agg_s,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.t_export_s')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.t_export_s')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.t_export_s')) AS DOUBLE) END AS t_export_s,
         CASE WHEN list_contains(keys, 'latency_total_s') THEN CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.latency_total_s')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.latency_total_s')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.latency_total_s')) AS DOUBLE) END ELSE CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.latency_sec')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.latency_sec')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.latency_sec')) AS DOUBLE) END END AS latency_total_s,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.throughput_gb_min')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.throughput_gb_min')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.throughput_gb_min')) AS DOUBLE) END AS throughput_gb_min,
         CASE WHEN regexp_full_match(trim(json_extract_string(doc, '$.peak_rss_mb')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(json_extract_string(doc, '$.peak_rss_mb')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(doc, '$.peak_rss_mb')) AS DOUBLE) END AS peak_rss_mb,
         CASE WHEN json_type(doc, '$.ok') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.ok') AS BOOLEAN) END AS ok,
         modified_at
  FROM valid
)
SELECT _file, run_id, timestamp, stack, dataset, dataset_group, volume_gb_disk, t_ingest_s, t_clean_s, t_agg_s, t_export_s, latency_total_s, throughput_gb_min, peak_rss_mb, ok FROM runs
