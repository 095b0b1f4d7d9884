SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, count(*) AS copies,
       count(DISTINCT source_file) AS file_count,
       count(DISTINCT row(tpep_dropoff_datetime, passenger_count, trip_distance, total_amount))
           AS variants,
       min(source_file) AS first_file,
       first(row_index ORDER BY source_file, row_index) AS first_row_index
FROM {{keyed_trips}}
GROUP BY ALL
HAVING count(*) > 1
