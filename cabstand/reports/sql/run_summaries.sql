SELECT run_seq, place::INTEGER AS line_no, run_id, run_type, stage, elapsed_seconds, row_count
FROM {{run_stages}}
UNION ALL
SELECT run_seq, (len(stages) + 1)::INTEGER, run_id, run_type, 'TOTAL', total_elapsed_seconds, NULL
FROM run_log
