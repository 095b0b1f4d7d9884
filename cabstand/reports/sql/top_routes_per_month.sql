WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY pickup_month
                                  ORDER BY trip_count DESC, pulocationid, dolocationid))::INTEGER
                  AS route_rank
    FROM (
        SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
               pulocationid, dolocationid,
               count(DISTINCT row(vendorid, tpep_pickup_datetime)) AS trip_count
        FROM {{keyed_trips}}
        WHERE pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
        GROUP BY ALL
    )
)
SELECT r.pickup_month, r.route_rank,
       r.pulocationid::INTEGER AS pulocationid, r.dolocationid::INTEGER AS dolocationid,
       pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
       r.trip_count, p.route_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.pulocationid = r.pulocationid AND p.dolocationid = r.dolocationid
                  AND p.pickup_month = r.pickup_month - INTERVAL 1 MONTH
LEFT JOIN zones pu ON pu.locationid = r.pulocationid
LEFT JOIN zones dz ON dz.locationid = r.dolocationid
WHERE r.route_rank <= 20
