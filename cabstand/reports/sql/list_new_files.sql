SELECT filename, (row_number() OVER (ORDER BY filename))::INTEGER AS load_order,
       (SELECT count(*) FROM trips WHERE source_file = f.filename) AS raw_rows,
       (SELECT count(*) FROM validation_log v WHERE v.filename = f.filename) AS times_rejected
FROM {{trip_files}} f
WHERE filename NOT IN (SELECT filename FROM processed_files)
