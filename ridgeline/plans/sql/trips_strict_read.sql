WITH strict AS (
  SELECT CASE WHEN regexp_full_match(trim(VendorID), '[+-]?\d+') THEN TRY_CAST(trim(VendorID) AS INTEGER) END AS VendorID,
         CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_pickup_datetime), '0000') THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS tpep_pickup_datetime,
         CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_dropoff_datetime), '0000') THEN TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) END AS tpep_dropoff_datetime,
         CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?\d+') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passenger_count,
         CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(trip_distance) AS DOUBLE)) THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
         CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?\d+') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS PULocationID,
         CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?\d+') THEN TRY_CAST(trim(DOLocationID) AS INTEGER) END AS DOLocationID,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount, source_file
  FROM trips
  WHERE NOT ((nullif(trim(VendorID), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(VendorID), '[+-]?\d+') THEN TRY_CAST(trim(VendorID) AS INTEGER) END) IS NULL)
      OR (nullif(trim(tpep_pickup_datetime), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_pickup_datetime), '0000') THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END) IS NULL)
      OR (nullif(trim(tpep_dropoff_datetime), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_dropoff_datetime), '0000') THEN TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) END) IS NULL)
      OR (nullif(trim(passenger_count), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?\d+') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END) IS NULL)
      OR (nullif(trim(trip_distance), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(trip_distance) AS DOUBLE)) THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END) IS NULL AND NOT coalesce(regexp_full_match(trim(trip_distance), '(?i)[+-]?(nan|inf|infinity)'), false))
      OR (nullif(trim(PULocationID), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?\d+') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END) IS NULL)
      OR (nullif(trim(DOLocationID), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?\d+') THEN TRY_CAST(trim(DOLocationID) AS INTEGER) END) IS NULL)
      OR (nullif(trim(total_amount), '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END) IS NULL AND NOT coalesce(regexp_full_match(trim(total_amount), '(?i)[+-]?(nan|inf|infinity)'), false)))
)
SELECT * FROM strict
