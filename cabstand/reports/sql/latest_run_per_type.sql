SELECT run_type, run_seq, run_id, total_elapsed_seconds, len(stages)::INTEGER AS stage_count,
       count(*) OVER (PARTITION BY run_type) AS run_count
FROM run_log
QUALIFY run_seq = max(run_seq) OVER (PARTITION BY run_type)
