-- The incremental job's rows, without their load time.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid::INTEGER AS pulocationid, dolocationid::INTEGER AS dolocationid,
       pickup_zone, dropoff_zone, passengers AS passenger_count, trip_distance,
       round(seconds / 60, 2) AS trip_duration_minutes, pickup_date, source_file
FROM {{strict_trips}}
