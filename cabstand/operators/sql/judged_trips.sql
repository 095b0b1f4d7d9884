-- Every row with the reason why the strict rules drop it; null if they keep it.
WITH checked AS (
    SELECT *,
           CASE
               WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
               WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
               WHEN (passenger_count >= 1 AND passenger_count < 2147483648) IS NOT TRUE
                   THEN 'passengers'
               WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance'
               WHEN (pulocationid BETWEEN 1 AND 263) IS NOT TRUE THEN 'pickup_location'
               WHEN (dolocationid BETWEEN 1 AND 263) IS NOT TRUE THEN 'dropoff_location'
           END AS basic_fault
    FROM {{timed_trips}}
), grouped AS (
    SELECT *,
           min(row_index) FILTER (basic_fault IS NULL) OVER (
               PARTITION BY source_file, vendorid, tpep_pickup_datetime, pulocationid, dolocationid
           ) AS first_copy
    FROM checked
)
SELECT *,
       CASE
           WHEN basic_fault IS NOT NULL THEN basic_fault
           WHEN row_index > first_copy THEN 'duplicate'
           WHEN (total_amount >= 0) IS NOT TRUE THEN 'amount'
           WHEN mph > 100 THEN 'speed'
       END AS reason
FROM grouped
