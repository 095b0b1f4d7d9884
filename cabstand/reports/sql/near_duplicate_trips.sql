SELECT source_file, row_index, tpep_pickup_datetime,
       max(tpep_pickup_datetime) OVER (
           PARTITION BY vendorid, pulocationid, dolocationid, trip_distance, total_amount
           ORDER BY epoch_us(tpep_pickup_datetime) RANGE BETWEEN 90000000 PRECEDING AND 1 PRECEDING
       ) AS earlier_pickup,
       (epoch_us(tpep_pickup_datetime) - epoch_us(earlier_pickup)) / 1000000 AS shift_seconds
FROM {{keyed_trips}}
WHERE isfinite(trip_distance) AND isfinite(total_amount)
QUALIFY earlier_pickup IS NOT NULL
