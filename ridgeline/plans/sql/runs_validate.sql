WITH files AS (
  SELECT path, modified_at,
         regexp_replace(content, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,}\]])', '\1null\3', 'g') AS doc
  FROM run_files WHERE suffix(path, '.json')
),
docs AS (
  SELECT path, modified_at, doc, json_valid(doc) AS is_json,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM files
)
SELECT replace(path, '\', '/') AS _file, CASE WHEN NOT is_json THEN 'invalid_json'
            WHEN keys IS NULL THEN 'not_object'
            WHEN NOT list_contains(keys, 'stack') THEN 'no_stack_key'
            WHEN NOT (list_contains(keys, 'latency_total_s') OR list_contains(keys, 'latency_sec')) THEN 'no_latency_key'
            ELSE 'valid' END AS verdict FROM docs
