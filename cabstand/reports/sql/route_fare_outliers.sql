WITH fares AS (
    SELECT *
    FROM trips
    WHERE pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
      AND isfinite(fare_amount) AND fare_amount > 0
), quartiles AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
           list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3_fare
    FROM fares
    GROUP BY pulocationid, dolocationid
)
SELECT source_file, row_index,
       pulocationid::INTEGER AS pulocationid, dolocationid::INTEGER AS dolocationid,
       fare_amount, q1_fare, q3_fare, route_trips
FROM fares
JOIN quartiles USING (pulocationid, dolocationid)
WHERE route_trips >= 8 AND fare_amount > q3_fare + 3 * (q3_fare - q1_fare)
