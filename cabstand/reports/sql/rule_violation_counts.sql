WITH judged AS (
    SELECT source_file,
           [tpep_pickup_datetime IS NULL,
            tpep_dropoff_datetime IS NULL,
            (passenger_count >= 1 AND passenger_count < 2147483648) IS NOT TRUE,
            (trip_distance > 0) IS NOT TRUE,
            (pulocationid BETWEEN 1 AND 263) IS NOT TRUE,
            (dolocationid BETWEEN 1 AND 263) IS NOT TRUE,
            (total_amount >= 0) IS NOT TRUE,
            (mph > 100) IS TRUE] AS faults
    FROM {{timed_trips}}
)
SELECT source_file, rule_name, count(*) FILTER (broken) AS violations,
       count(*) FILTER (broken AND fault_count = 1) AS sole_violations, count(*) AS file_rows
FROM (
    SELECT source_file, list_sum(faults::INTEGER[]) AS fault_count, unnest(faults) AS broken,
           unnest(['missing_pickup', 'missing_dropoff', 'passengers', 'distance',
                   'pickup_location', 'dropoff_location', 'amount', 'speed']) AS rule_name
    FROM judged
)
GROUP BY ALL
