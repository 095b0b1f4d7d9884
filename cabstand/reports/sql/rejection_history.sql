WITH rejected AS (
    SELECT filename, count(*) AS rejections, count(DISTINCT reason) AS distinct_reasons,
           min(logged_at) AS first_rejected, max(logged_at) AS last_rejected,
           first(reason ORDER BY logged_at DESC, reason DESC) AS last_reason
    FROM (SELECT DISTINCT * FROM validation_log)
    GROUP BY filename
)
SELECT *,
       CASE WHEN EXISTS (SELECT 1 FROM processed_files p
                         WHERE p.filename = r.filename AND processed_at > last_rejected) THEN 'loaded'
            WHEN filename IN (SELECT filename FROM inbox_files) THEN 'waiting'
            ELSE 'withdrawn'
       END AS outcome
FROM rejected r
