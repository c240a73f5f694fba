SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID, DOLocationID, total_amount, source_file, COUNT(*) AS copies FROM trips GROUP BY ALL HAVING COUNT(*) > 1
