SELECT COUNT(*) AS files, CAST(coalesce(SUM(octet_length(encode(content))), 0) AS BIGINT) AS bytes,
       coalesce(SUM(octet_length(encode(content))), 0) / 1e9 AS volume_gb
FROM run_files WHERE suffix(path, '.json')
