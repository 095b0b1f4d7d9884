SELECT vendorid, limit_mph, count(*) AS checked, count(*) FILTER (mph > limit_mph) AS removed,
       removed / checked AS removed_share
FROM (
    SELECT vendorid, mph, unnest([40, 60, 80, 100, 120, 150]) AS limit_mph
    FROM {{timed_trips}}
    WHERE seconds > 0 AND trip_distance > 0 AND isfinite(trip_distance)
)
GROUP BY vendorid, limit_mph
