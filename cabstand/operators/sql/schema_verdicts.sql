-- Each trip file with the first fault of its schema, if it has one.
WITH required AS (
    SELECT filename, file_columns,
           unnest(range(9)) AS place,
           unnest(['tpep_pickup_datetime', 'fare_amount', 'trip_distance', 'PULocationID',
                   'DOLocationID', 'VendorID', 'tpep_dropoff_datetime', 'passenger_count',
                   'total_amount']) AS wanted
    FROM {{trip_files}}
), checked AS (
    SELECT filename, place, wanted,
           [c FOR c IN file_columns IF c.column_name = wanted] AS hits,
           coalesce(lower(hits[-1].column_type), '') AS kind,
           CASE
               WHEN place = 0 THEN kind IN ('timestamp', 'timestamp_ntz')
               WHEN place <= 2 THEN kind IN ('double', 'float', 'decimal') OR kind LIKE 'decimal(%)'
               WHEN place <= 4 THEN kind IN ('tinyint', 'smallint', 'int', 'bigint')
               ELSE true
           END AS accepted
    FROM required
)
SELECT filename,
       arg_min(CASE
                   WHEN coalesce(len(hits), 0) = 0 THEN 'Missing required column: ' || wanted
                   WHEN NOT accepted THEN 'Column ' || wanted || ' has invalid type: ' || kind
               END, place) AS reason
FROM checked
GROUP BY filename
