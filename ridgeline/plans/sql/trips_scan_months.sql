SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID, DOLocationID, total_amount, source_file, split_part(source_file, '/', 1) AS service,
       split_part(source_file, '/', 2) AS file_y, split_part(source_file, '/', 3) AS file_m
FROM trips
WHERE regexp_replace(source_file, '/[^/]*$', '') IN ('yellow/2016/01', 'yellow/2016/02', 'yellow/2016/03')
