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
left_side AS (
  SELECT CAST(CAST(pickup_ts AS DATE) AS TIMESTAMP) AS day, COUNT(*) AS trips,
       CAST(CAST(SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS avg_distance,
       CAST(CAST(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) AS revenue FROM clean GROUP BY 1
),
dtyped AS (
  SELECT CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND NOT starts_with(trim(tpep_pickup_datetime), '0000') THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS pickup_ts, CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(trip_distance) AS DOUBLE)) THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)) THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount
  FROM (SELECT DISTINCT * FROM trips)
),
dclean AS (SELECT * FROM dtyped WHERE pickup_ts IS NOT NULL AND total_amount IS NOT NULL AND total_amount >= 0),
right_side AS (
  SELECT CAST(CAST(pickup_ts AS DATE) AS TIMESTAMP) AS day,
       COUNT(*) AS trips,
       CAST(CAST(SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS avg_distance,
       CAST(CAST(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,8))) AS VARCHAR) AS DOUBLE) AS revenue FROM dclean GROUP BY 1
)
SELECT coalesce(l.day, r.day) AS day,
       CASE WHEN l.day IS NULL THEN 'right_only' WHEN r.day IS NULL THEN 'left_only'
            WHEN l.trips = r.trips
             AND ((l.avg_distance IS NULL AND r.avg_distance IS NULL) OR abs(l.avg_distance - r.avg_distance) <= 1e-6)
             AND ((l.revenue IS NULL AND r.revenue IS NULL) OR abs(l.revenue - r.revenue) <= 1e-6)
            THEN 'match' ELSE 'mismatch' END AS status,
       l.trips AS left_trips, r.trips AS right_trips, l.revenue AS left_revenue, r.revenue AS right_revenue,
       greatest(abs(l.avg_distance - r.avg_distance), abs(l.revenue - r.revenue)) AS max_abs_diff
FROM left_side l FULL OUTER JOIN right_side r ON l.day = r.day
