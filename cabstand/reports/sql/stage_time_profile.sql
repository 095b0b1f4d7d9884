SELECT run_type, stage, count(*) AS executions,
       list(elapsed_seconds ORDER BY elapsed_seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(elapsed_seconds ORDER BY elapsed_seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
       sum(row_count) / nullif(sum(elapsed_seconds) FILTER (row_count IS NOT NULL), 0)
           AS rows_per_second
FROM {{run_stages}}
WHERE stage IS NOT NULL AND isfinite(elapsed_seconds) AND elapsed_seconds >= 0
GROUP BY run_type, stage
