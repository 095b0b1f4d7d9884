WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY filename) AS entries
    FROM processed_files
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY processed_at DESC, row_count DESC) = 1
), known AS (
    SELECT filename FROM processed_files UNION SELECT filename FROM {{trip_files}}
), sizes AS (
    SELECT source_file AS filename, count(*) AS raw_rows FROM trips GROUP BY 1
)
SELECT filename, coalesce(entries, 0) AS manifest_entries, row_count AS recorded_rows,
       CASE WHEN modified_at IS NOT NULL THEN coalesce(raw_rows, 0) END AS current_rows,
       CASE WHEN entries IS NULL THEN 'not_loaded'
            WHEN modified_at IS NULL THEN 'gone'
            WHEN row_count <> current_rows THEN 'count_differs'
            WHEN modified_at > processed_at THEN 'modified'
            ELSE 'ok'
       END AS finding
FROM known
LEFT JOIN loads USING (filename)
LEFT JOIN inbox_files USING (filename)
LEFT JOIN sizes USING (filename)
