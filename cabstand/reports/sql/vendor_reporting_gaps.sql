SELECT vendorid, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM (
    SELECT vendorid, tpep_pickup_datetime AS gap_end,
           lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime)
               AS gap_start
    FROM trips
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 3 HOUR
