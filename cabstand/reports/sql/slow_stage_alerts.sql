WITH executions AS (
    SELECT run_seq, stage, run_type, arg_max(elapsed_seconds, place) AS elapsed_seconds
    FROM {{run_stages}}
    WHERE stage IS NOT NULL AND isfinite(elapsed_seconds) AND elapsed_seconds >= 0
    GROUP BY ALL
)
SELECT *, avg(elapsed_seconds) OVER earlier AS baseline_seconds,
       (count(*) OVER earlier)::INTEGER AS baseline_runs
FROM executions
WINDOW earlier AS (PARTITION BY run_type, stage ORDER BY run_seq
                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 3 AND elapsed_seconds > 2 * baseline_seconds
