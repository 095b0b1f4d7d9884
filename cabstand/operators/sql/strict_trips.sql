-- The rows that the strict rules keep, with their zones.
SELECT t.*,
       trunc(passenger_count)::INTEGER AS passengers,
       pu.zone_name AS pickup_zone, pu.borough AS pickup_borough,
       dz.zone_name AS dropoff_zone, dz.borough AS dropoff_borough
FROM {{judged_trips}} t
LEFT JOIN zones pu ON pu.locationid = t.pulocationid
LEFT JOIN zones dz ON dz.locationid = t.dolocationid
WHERE reason IS NULL
