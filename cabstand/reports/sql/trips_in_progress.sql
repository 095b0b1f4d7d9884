WITH rides AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    FROM trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
      AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY instant) AS under_way
    FROM (SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS instant,
                 unnest([1, -1]) AS step
          FROM rides)
)
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS trips_started,
       max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE step = 1
GROUP BY 1
