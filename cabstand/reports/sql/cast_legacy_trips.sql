SELECT source_file, row_index, tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime,
       passengers AS passenger_count, trip_distance::DOUBLE AS trip_distance,
       origin AS pulocationid, destination AS dolocationid,
       (t.tpep_dropoff_datetime IS NOT NULL AND dropoff IS NULL)::INTEGER
           + (t.passenger_count IS NOT NULL AND passengers IS NULL)::INTEGER
           + (t.pulocationid IS NOT NULL AND origin IS NULL)::INTEGER
           + (t.dolocationid IS NOT NULL AND destination IS NULL)::INTEGER AS lost_values
FROM (SELECT *, try_cast(pulocationid AS INTEGER) AS origin,
             try_cast(dolocationid AS INTEGER) AS destination
      FROM {{converted_legacy_trips}}) t
