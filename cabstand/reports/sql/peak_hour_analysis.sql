SELECT *,
       (row_number() OVER (PARTITION BY pickup_borough, iso_weekday
                           ORDER BY trip_count DESC, pickup_hour))::INTEGER AS hour_rank,
       hour_rank <= 3 AS is_peak
FROM (
    SELECT pickup_borough, isodow(tpep_pickup_datetime)::INTEGER AS iso_weekday,
           hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
           count(*) AS trip_count, sum(passengers)::BIGINT AS passengers
    FROM {{strict_trips}}
    GROUP BY ALL
)
