SELECT 'VendorID' AS column_name, CASE WHEN COUNT(nullif(trim(VendorID), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(VendorID), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(VendorID), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(VendorID), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(VendorID), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(VendorID), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(VendorID), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(VendorID), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(VendorID), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(VendorID), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(VendorID), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(VendorID), ''), '0000') AND TRY_CAST(nullif(trim(VendorID), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(VendorID), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, CASE WHEN COUNT(nullif(trim(tpep_pickup_datetime), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_pickup_datetime), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(tpep_pickup_datetime), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(tpep_pickup_datetime), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_pickup_datetime), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(tpep_pickup_datetime), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(tpep_pickup_datetime), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_pickup_datetime), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(tpep_pickup_datetime), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(tpep_pickup_datetime), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_pickup_datetime), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(tpep_pickup_datetime), ''), '0000') AND TRY_CAST(nullif(trim(tpep_pickup_datetime), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(tpep_pickup_datetime), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, CASE WHEN COUNT(nullif(trim(tpep_dropoff_datetime), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_dropoff_datetime), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(tpep_dropoff_datetime), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(tpep_dropoff_datetime), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_dropoff_datetime), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(tpep_dropoff_datetime), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(tpep_dropoff_datetime), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_dropoff_datetime), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(tpep_dropoff_datetime), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(tpep_dropoff_datetime), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(tpep_dropoff_datetime), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(tpep_dropoff_datetime), ''), '0000') AND TRY_CAST(nullif(trim(tpep_dropoff_datetime), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(tpep_dropoff_datetime), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'passenger_count' AS column_name, CASE WHEN COUNT(nullif(trim(passenger_count), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(passenger_count), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(passenger_count), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(passenger_count), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(passenger_count), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(passenger_count), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(passenger_count), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(passenger_count), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(passenger_count), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(passenger_count), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(passenger_count), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(passenger_count), ''), '0000') AND TRY_CAST(nullif(trim(passenger_count), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(passenger_count), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'trip_distance' AS column_name, CASE WHEN COUNT(nullif(trim(trip_distance), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(trip_distance), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(trip_distance), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(trip_distance), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(trip_distance), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(trip_distance), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(trip_distance), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(trip_distance), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(trip_distance), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(trip_distance), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(trip_distance), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(trip_distance), ''), '0000') AND TRY_CAST(nullif(trim(trip_distance), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(trip_distance), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'PULocationID' AS column_name, CASE WHEN COUNT(nullif(trim(PULocationID), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(PULocationID), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(PULocationID), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(PULocationID), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(PULocationID), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(PULocationID), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(PULocationID), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(PULocationID), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(PULocationID), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(PULocationID), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(PULocationID), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(PULocationID), ''), '0000') AND TRY_CAST(nullif(trim(PULocationID), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(PULocationID), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'DOLocationID' AS column_name, CASE WHEN COUNT(nullif(trim(DOLocationID), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(DOLocationID), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(DOLocationID), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(DOLocationID), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(DOLocationID), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(DOLocationID), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(DOLocationID), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(DOLocationID), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(DOLocationID), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(DOLocationID), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(DOLocationID), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(DOLocationID), ''), '0000') AND TRY_CAST(nullif(trim(DOLocationID), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(DOLocationID), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'total_amount' AS column_name, CASE WHEN COUNT(nullif(trim(total_amount), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(total_amount), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(total_amount), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(total_amount), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(total_amount), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(total_amount), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(total_amount), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(total_amount), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(total_amount), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(total_amount), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(total_amount), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(total_amount), ''), '0000') AND TRY_CAST(nullif(trim(total_amount), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(total_amount), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
UNION ALL
SELECT 'source_file' AS column_name, CASE WHEN COUNT(nullif(trim(source_file), '')) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match(nullif(trim(source_file), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(source_file), '') AS INTEGER) IS NOT NULL) FILTER (WHERE nullif(trim(source_file), '') IS NOT NULL) THEN 'int'
  WHEN bool_and(regexp_full_match(nullif(trim(source_file), ''), '[+-]?\d+') AND TRY_CAST(nullif(trim(source_file), '') AS BIGINT) IS NOT NULL) FILTER (WHERE nullif(trim(source_file), '') IS NOT NULL) THEN 'bigint'
  WHEN bool_and(regexp_full_match(nullif(trim(source_file), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(nullif(trim(source_file), ''), '(?i)[+-]?(nan|inf|infinity)')) FILTER (WHERE nullif(trim(source_file), '') IS NOT NULL) THEN 'double'
  WHEN bool_and(regexp_full_match(nullif(trim(source_file), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(nullif(trim(source_file), ''), '0000') AND TRY_CAST(nullif(trim(source_file), '') AS TIMESTAMP) IS NOT NULL) FILTER (WHERE nullif(trim(source_file), '') IS NOT NULL) THEN 'timestamp_ntz'
  ELSE 'string' END AS inferred_type FROM trips
