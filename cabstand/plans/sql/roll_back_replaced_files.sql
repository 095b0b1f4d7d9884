WITH loads AS (
    SELECT filename, count(*) AS entries, max(processed_at) AS loaded_at
    FROM processed_files
    GROUP BY filename
), kept AS (
    SELECT source_file AS filename, count(*) AS trip_count FROM {{strict_trips}} GROUP BY 1
)
SELECT filename,
       coalesce(modified_at > loaded_at, false) AS rolled_back,
       coalesce(trip_count, 0) AS rows_before,
       CASE WHEN rolled_back THEN 0 ELSE rows_before END AS rows_after,
       CASE WHEN rolled_back THEN 0 ELSE entries END AS entries_after
FROM loads
LEFT JOIN inbox_files USING (filename)
LEFT JOIN kept USING (filename)
