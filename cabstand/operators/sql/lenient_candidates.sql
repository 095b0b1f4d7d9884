-- The rows that pass the lenient rules, each with the key by which those rules deduplicate.
SELECT *,
       row(tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount)
           AS charge
FROM {{timed_trips}}
WHERE passenger_count > 0 AND trip_distance >= 0 AND total_amount >= 0
  AND tpep_pickup_datetime <= tpep_dropoff_datetime
