WITH uses AS (
    SELECT pulocationid AS locationid, 'pickup' AS used_as, NULL AS zone_name FROM trips
    UNION ALL
    SELECT dolocationid, 'dropoff', NULL FROM trips
    UNION ALL
    SELECT locationid, 'lookup', zone_name FROM zones
)
SELECT locationid, max(zone_name) AS zone_name, bool_or(used_as = 'lookup') AS in_lookup,
       (locationid BETWEEN 1 AND 263) IS TRUE AS in_range,
       count(*) FILTER (used_as = 'pickup') AS pickups,
       count(*) FILTER (used_as = 'dropoff') AS dropoffs
FROM uses
GROUP BY locationid
