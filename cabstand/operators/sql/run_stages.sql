-- One row per element of each run's stages.
SELECT run_seq, run_id, run_type, place,
       step.stage AS stage, step.elapsed_seconds AS elapsed_seconds, step.row_count AS row_count
FROM (SELECT *, unnest(stages) AS step, generate_subscripts(stages, 1) AS place FROM run_log)
