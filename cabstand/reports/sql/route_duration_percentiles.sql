SELECT pulocationid::INTEGER AS pulocationid, dolocationid::INTEGER AS dolocationid,
       len(times) AS trip_count,
       times[(50 * trip_count + 99) // 100] AS p50_seconds,
       times[(90 * trip_count + 99) // 100] AS p90_seconds,
       p90_seconds / p50_seconds AS delay_ratio
FROM (
    SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds) AS times
    FROM {{timed_trips}}
    WHERE seconds > 0 AND pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
    GROUP BY ALL
)
