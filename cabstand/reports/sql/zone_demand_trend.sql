WITH daily AS (
    SELECT pulocationid::INTEGER AS pulocationid, tpep_pickup_datetime::DATE AS pickup_date,
           count(DISTINCT row(vendorid, tpep_pickup_datetime, dolocationid)) AS trip_count
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND trips.pulocationid BETWEEN 1 AND 263
    GROUP BY ALL
)
SELECT d.pulocationid, d.pickup_date, d.trip_count,
       coalesce(max(p.trip_count) FILTER (p.pickup_date = d.pickup_date - 7), 0) AS week_ago_count,
       coalesce(sum(p.trip_count), 0) / 7 AS prior_week_mean,
       d.trip_count >= 5 AND 7 * d.trip_count > 3 * coalesce(sum(p.trip_count), 0) AS is_surge
FROM daily d
LEFT JOIN daily p ON p.pulocationid = d.pulocationid
                 AND p.pickup_date BETWEEN d.pickup_date - 7 AND d.pickup_date - 1
GROUP BY 1, 2, 3
