WITH latest AS (
    SELECT * FROM run_log QUALIFY run_seq = max(run_seq) OVER (PARTITION BY run_type)
), steps AS (
    SELECT run_type, stage, min(place) AS place, last(elapsed_seconds ORDER BY place) AS took
    FROM {{run_stages}}
    WHERE stage IS NOT NULL AND run_seq IN (SELECT run_seq FROM latest)
    GROUP BY ALL
), paired AS (
    SELECT row_number() OVER (ORDER BY a.place NULLS LAST, b.place) AS line_no, stage,
           a.took AS initial_seconds, b.took AS incremental_seconds
    FROM (SELECT * FROM steps WHERE run_type = 'initial') a
    FULL JOIN (SELECT * FROM steps WHERE run_type = 'incremental') b USING (stage)
)
SELECT * REPLACE (line_no::INTEGER AS line_no) FROM paired
UNION ALL
SELECT (SELECT count(*) + 1 FROM paired)::INTEGER, 'TOTAL',
       (SELECT total_elapsed_seconds FROM latest WHERE run_type = 'initial'),
       (SELECT total_elapsed_seconds FROM latest WHERE run_type = 'incremental')
