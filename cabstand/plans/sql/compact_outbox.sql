-- Without data_files, which depends on the size of the data.
SELECT pickup_date, count(*) AS trip_count, count(DISTINCT source_file) AS source_files,
       sum(seconds)::BIGINT AS total_seconds
FROM {{strict_trips}}
GROUP BY pickup_date
