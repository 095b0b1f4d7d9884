-- The inbox entries that count as trip files.
SELECT * FROM inbox_files WHERE ends_with(filename, '.parquet') AND NOT contains(filename, '/')
