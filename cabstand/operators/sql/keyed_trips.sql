-- The rows that say enough to recognise their trip.
SELECT *
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
