SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, tpep_dropoff_datetime,
       passenger_count, trip_distance, total_amount, source_file, row_index,
       CASE WHEN was_loaded THEN 'kept'
            WHEN bool_or(was_loaded) OVER trip THEN 'updated'
            ELSE 'inserted'
       END AS merge_action
FROM (SELECT *, source_file IN (SELECT filename FROM processed_files) AS was_loaded
      FROM {{trip_offers}})
WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
QUALIFY row_number() OVER (trip ORDER BY modified_at DESC, source_file DESC) = 1
