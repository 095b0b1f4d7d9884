-- Without the run id and the measured times.
WITH kept AS (SELECT DISTINCT charge FROM {{lenient_candidates}})
SELECT 'initial' AS run_type, stage_no, stage,
       CASE WHEN stage_no = 1 THEN (SELECT count(*) FROM trips)
            WHEN stage_no < 5 THEN (SELECT count(*) FROM kept)
       END AS row_count
FROM (VALUES (1, 'read_parquet'), (2, 'clean_and_dedup'), (3, 'enrich_join'),
             (4, 'derive_fields'), (5, 'write_parquet')) AS stages(stage_no, stage)
