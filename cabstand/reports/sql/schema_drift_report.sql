WITH readable AS (
    SELECT * FROM {{trip_files}} WHERE file_columns IS NOT NULL
), present AS (
    SELECT filename, c.column_name AS column_name, lower(arg_max(c.column_type, place)) AS file_type
    FROM (SELECT filename, unnest(file_columns) AS c, generate_subscripts(file_columns, 1) AS place
          FROM readable)
    WHERE c.column_name IS NOT NULL AND c.column_type IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT column_name, first(file_type ORDER BY files DESC, file_type) AS usual_type
    FROM (SELECT column_name, file_type, count(*) AS files FROM present GROUP BY ALL)
    GROUP BY column_name
    HAVING 2 * sum(files) > (SELECT count(*) FROM readable)
), expected AS (
    SELECT filename, unnest((SELECT list(usual) FROM usual), recursive := true) FROM readable
)
SELECT filename, column_name,
       CASE WHEN file_type IS NULL THEN 'missing'
            WHEN usual_type IS NULL THEN 'added'
            ELSE 'retyped'
       END AS drift,
       usual_type, file_type
FROM expected
FULL JOIN present USING (filename, column_name)
WHERE file_type IS DISTINCT FROM usual_type
