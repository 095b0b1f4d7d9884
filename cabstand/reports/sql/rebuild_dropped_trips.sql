WITH checked AS (
    SELECT *,
           {'file': source_file, 'place': row_index} AS record,
           CASE
               WHEN (passenger_count > 0) IS NOT TRUE THEN 'passengers'
               WHEN (trip_distance >= 0) IS NOT TRUE THEN 'distance'
               WHEN (tpep_pickup_datetime <= tpep_dropoff_datetime) IS NOT TRUE THEN 'time_order'
               WHEN (total_amount >= 0) IS NOT TRUE THEN 'amount'
           END AS fault
    FROM trips
), grouped AS (
    SELECT *,
           min(record) FILTER (fault IS NULL) OVER (
               PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                            dolocationid, total_amount
           ) AS first_copy
    FROM checked
)
SELECT source_file, row_index, coalesce(fault, 'duplicate') AS reason,
       CASE WHEN fault IS NULL THEN first_copy['file'] END AS duplicate_of_file,
       CASE WHEN fault IS NULL THEN first_copy['place'] END AS duplicate_of
FROM grouped
WHERE fault IS NOT NULL OR record <> first_copy
