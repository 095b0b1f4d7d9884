SELECT source_file, count(*) AS rows_checked, 0::BIGINT AS violations,
       min(passengers) AS min_passengers, min(trip_distance) AS min_distance,
       min(total_amount) AS min_total_amount,
       max(greatest(pulocationid, dolocationid))::INTEGER AS max_location,
       max(mph) AS max_speed_mph
FROM {{strict_trips}}
GROUP BY source_file
