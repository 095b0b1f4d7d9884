SELECT filename, reason,
       1 + (SELECT count(*) FROM validation_log l WHERE l.filename = v.filename) AS times_rejected
FROM {{schema_verdicts}} v
WHERE reason IS NOT NULL AND filename NOT IN (SELECT filename FROM processed_files)
