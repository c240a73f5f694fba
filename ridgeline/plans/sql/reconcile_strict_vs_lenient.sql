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
),
l AS (SELECT CAST(CAST(pickup_ts AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS trips,
       CAST(CAST(SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS avg_distance,
       CAST(CAST(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) AS revenue FROM clean GROUP BY 1),
strict AS (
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
),
sclean AS (SELECT tpep_pickup_datetime AS pickup_ts, trip_distance, total_amount FROM strict
           WHERE tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL AND total_amount >= 0),
r AS (SELECT CAST(CAST(pickup_ts AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS trips,
       CAST(CAST(SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS avg_distance,
       CAST(CAST(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) AS revenue FROM sclean GROUP BY 1)
SELECT coalesce(l.day, r.day) AS day,
       CASE WHEN l.day IS NULL THEN 'right_only' WHEN r.day IS NULL THEN 'left_only'
            WHEN l.trips = r.trips
             AND ((l.avg_distance IS NULL AND r.avg_distance IS NULL) OR abs(l.avg_distance - r.avg_distance) <= 1e-6)
             AND ((l.revenue IS NULL AND r.revenue IS NULL) OR abs(l.revenue - r.revenue) <= 1e-6)
            THEN 'match' ELSE 'mismatch' END AS status,
       l.trips AS lenient_trips, r.trips AS strict_trips, coalesce(l.trips, 0) - coalesce(r.trips, 0) AS trips_lost,
       CASE WHEN l.day IS NOT NULL AND r.day IS NOT NULL THEN greatest(abs(l.avg_distance - r.avg_distance), abs(l.revenue - r.revenue)) END AS max_abs_diff
FROM l FULL OUTER JOIN r ON l.day = r.day
