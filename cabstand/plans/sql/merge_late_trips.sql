WITH kept AS (
    SELECT pickup_date, bool_or(source_file IN (SELECT filename FROM processed_files)) AS was_stored
    FROM {{lenient_candidates}}
    GROUP BY pickup_date, charge
)
SELECT pickup_date, count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (NOT was_stored) AS rows_added, count(*) AS rows_after
FROM kept
GROUP BY pickup_date
