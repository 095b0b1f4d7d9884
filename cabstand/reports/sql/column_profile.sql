SELECT source_file, column_name,
       count(*) FILTER (reading IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(reading)) AS nonfinite_count,
       count(*) FILTER (isfinite(reading)) AS finite_count,
       count(DISTINCT reading) FILTER (isfinite(reading)) AS distinct_count,
       min(reading) FILTER (isfinite(reading)) AS min_value,
       max(reading) FILTER (isfinite(reading)) AS max_value,
       avg(reading) FILTER (isfinite(reading)) AS mean_value
FROM trips
UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount
))
GROUP BY ALL
