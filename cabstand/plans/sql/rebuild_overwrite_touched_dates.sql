WITH kept AS (
    SELECT DISTINCT charge, pickup_date, seconds,
           CASE WHEN source_file IN (SELECT filename FROM processed_files) THEN 1 ELSE 2 END AS run
    FROM {{lenient_candidates}}
)
SELECT pickup_date, run AS written_by_run, count(*) AS trip_count,
       sum(seconds)::BIGINT AS total_seconds
FROM kept
GROUP BY pickup_date, run
QUALIFY run = max(run) OVER (PARTITION BY pickup_date)
