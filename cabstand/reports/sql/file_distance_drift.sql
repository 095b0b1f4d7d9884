WITH binned AS (
    SELECT source_file,
           CASE WHEN isfinite(trip_distance) IS NOT TRUE THEN 0
                WHEN trip_distance <= 0 THEN 1
                WHEN trip_distance <= 1 THEN 2
                WHEN trip_distance <= 2 THEN 3
                WHEN trip_distance <= 5 THEN 4
                WHEN trip_distance <= 10 THEN 5
                WHEN trip_distance <= 20 THEN 6
                ELSE 7
           END AS own_bin,
           unnest(range(8)) AS bin
    FROM trips
), cells AS (
    SELECT source_file, bin, count(*) AS file_rows, count(*) FILTER (bin = own_bin) AS hits
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT *, (hits + 1) / (file_rows + 8) AS p,
           (sum(hits) OVER everyone - hits + 1) / (sum(file_rows) OVER everyone - file_rows + 8) AS q
    FROM cells
    WINDOW everyone AS (PARTITION BY bin)
)
SELECT source_file, file_rows, sum((p - q) * ln(p / q)) AS drift_score FROM shares GROUP BY ALL
