-- Without processed_at, which for new entries is the time of the run.
WITH added AS (
    SELECT filename, (SELECT count(*) FROM trips WHERE source_file = v.filename) AS row_count
    FROM {{schema_verdicts}} v
    WHERE reason IS NULL AND filename NOT IN (SELECT filename FROM processed_files)
)
SELECT *,
       coalesce((SELECT max(filename) FROM added),
                (SELECT filename FROM processed_files
                 ORDER BY processed_at DESC, filename DESC LIMIT 1)) AS last_processed
FROM (
    SELECT filename, row_count, false AS is_new FROM processed_files
    UNION ALL
    SELECT filename, row_count, true FROM added
)
