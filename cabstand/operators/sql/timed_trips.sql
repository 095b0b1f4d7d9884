-- Every row with its duration in whole seconds and, where that is positive, its speed.
SELECT *,
       date_diff('second', date_trunc('second', tpep_pickup_datetime),
                 date_trunc('second', tpep_dropoff_datetime)) AS seconds,
       CASE WHEN seconds > 0 THEN trip_distance / (seconds::DOUBLE / 3600) END AS mph,
       tpep_pickup_datetime::DATE AS pickup_date
FROM trips
