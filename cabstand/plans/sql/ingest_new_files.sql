-- Without ingested_at, which is the time of the run.
SELECT *
FROM {{outbox_trips}}
WHERE source_file IN (SELECT filename FROM {{schema_verdicts}} WHERE reason IS NULL)
  AND source_file NOT IN (SELECT filename FROM processed_files)
