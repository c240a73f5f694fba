WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_pickup_datetime), '0000') THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS pickup_ts,
         CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_dropoff_datetime), '0000') THEN TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) END AS dropoff_ts,
         CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(trip_distance) AS DOUBLE)) THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
         CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?\d+') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS PULocationID,
         CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?\d+') THEN TRY_CAST(trim(DOLocationID) AS INTEGER) END AS DOLocationID,
         source_file
  FROM trips
),
clean AS (
  SELECT * FROM typed WHERE pickup_ts IS NOT NULL AND total_amount IS NOT NULL AND total_amount >= 0
)
SELECT * FROM clean
