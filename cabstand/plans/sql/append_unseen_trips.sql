SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, tpep_dropoff_datetime,
       passenger_count, trip_distance, total_amount, source_file, row_index
FROM (SELECT *, source_file IN (SELECT filename FROM processed_files) AS was_loaded
      FROM {{keyed_trips}})
WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
QUALIFY NOT bool_or(was_loaded) OVER trip
    AND row_number() OVER (trip ORDER BY source_file, row_index) = 1
