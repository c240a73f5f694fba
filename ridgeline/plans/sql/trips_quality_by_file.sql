SELECT source_file, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE reason = 'bad_pickup') AS bad_pickup,
       COUNT(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount,
       COUNT(*) FILTER (WHERE reason = 'negative_amount') AS negative_amount,
       COUNT(*) FILTER (WHERE reason IS NULL) AS clean_rows
FROM (SELECT source_file, CASE WHEN (CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_pickup_datetime), '0000') THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END) IS NULL THEN 'bad_pickup'
            WHEN (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) IS NULL THEN 'bad_amount'
            WHEN (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) < 0 THEN 'negative_amount' END AS reason FROM trips)
GROUP BY source_file
