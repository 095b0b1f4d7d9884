WITH counted AS (
    SELECT source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           try_cast(regexp_extract(source_file, '20[0-9]{2}-(0[1-9]|1[0-2])') || '-01' AS DATE)
               AS file_month,
           count(*) AS trip_count
    FROM trips
    GROUP BY ALL
)
SELECT source_file, pickup_month, file_month,
       date_diff('month', pickup_month, file_month)::INTEGER AS months_late, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY source_file) AS file_share
FROM counted
