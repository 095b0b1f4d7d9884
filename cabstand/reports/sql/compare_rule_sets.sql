WITH by_strict AS (
    SELECT pickup_date, count(*) AS raw_rows, count(*) FILTER (reason IS NULL) AS strict_rows
    FROM {{judged_trips}}
    GROUP BY pickup_date
), by_lenient AS (
    SELECT pickup_date, count(DISTINCT charge) AS kept FROM {{lenient_candidates}} GROUP BY 1
)
SELECT by_strict.*, coalesce(kept, 0) AS lenient_rows, lenient_rows - strict_rows AS difference
FROM by_strict
LEFT JOIN by_lenient USING (pickup_date)
