SELECT source_file, vendorid, count(*) AS checked, count(*) FILTER (gap > 0.005) AS too_high,
       count(*) FILTER (gap < -0.005) AS too_low,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_amount
FROM (
    SELECT source_file, vendorid,
           total_amount - (fare_amount + if(isfinite(extra), extra, 0)
                                       + if(isfinite(tip_amount), tip_amount, 0)
                                       + if(isfinite(tolls_amount), tolls_amount, 0)) AS gap
    FROM trips
    WHERE isfinite(fare_amount) AND isfinite(total_amount)
)
GROUP BY ALL
