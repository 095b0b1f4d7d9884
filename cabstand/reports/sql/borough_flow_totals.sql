SELECT CASE grouping(pu.borough, dz.borough)
           WHEN 0 THEN 'pair' WHEN 1 THEN 'from' WHEN 2 THEN 'to' ELSE 'all'
       END AS grain,
       pu.borough AS pickup_borough, dz.borough AS dropoff_borough,
       count(*) AS trip_count, sum(total_amount) AS revenue
FROM trips
LEFT JOIN zones pu ON pu.locationid = pulocationid
LEFT JOIN zones dz ON dz.locationid = dolocationid
WHERE isfinite(total_amount) AND total_amount >= 0
GROUP BY CUBE (pu.borough, dz.borough)
HAVING count(*) > 0
