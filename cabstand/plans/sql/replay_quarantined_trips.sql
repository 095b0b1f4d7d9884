WITH both_verdicts AS (
    SELECT *, reason IS NULL AS was_kept,
           row_index = min(row_index) OVER (
               PARTITION BY source_file, vendorid, tpep_pickup_datetime, pulocationid, dolocationid
           ) AND (total_amount >= 0) IS TRUE AND (mph > 100) IS NOT TRUE AS is_kept
    FROM {{judged_trips}}
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_distance > 0 AND pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
)
SELECT source_file, row_index, if(is_kept, 'readmitted', 'displaced') AS movement,
       passenger_count, total_amount
FROM both_verdicts
WHERE is_kept <> was_kept
