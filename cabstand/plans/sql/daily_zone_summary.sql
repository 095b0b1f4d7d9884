SELECT pickup_date, pulocationid::INTEGER AS pulocationid, pickup_zone, count(*) AS trip_count,
       sum(passengers)::BIGINT AS passengers,
       coalesce(sum(trip_distance) FILTER (isfinite(trip_distance)), 0) AS miles,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue,
       avg(seconds / 60) FILTER (seconds > 0) AS mean_minutes
FROM {{strict_trips}}
GROUP BY ALL
