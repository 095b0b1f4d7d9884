SELECT pickup_date,
       (row_number() OVER (PARTITION BY pickup_date
                           ORDER BY total_amount DESC, source_file, row_index))::INTEGER AS value_rank,
       source_file, row_index, pickup_zone, dropoff_zone, trip_distance, total_amount
FROM {{strict_trips}}
WHERE isfinite(total_amount)
QUALIFY value_rank <= 10
