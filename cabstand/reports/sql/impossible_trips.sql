SELECT source_file, row_index, zone_name AS pickup_zone, total_amount, mph AS speed_mph,
       (total_amount < 0) IS TRUE AS negative_amount, (mph > 100) IS TRUE AS too_fast
FROM {{timed_trips}}
LEFT JOIN zones ON locationid = pulocationid
WHERE negative_amount OR too_fast
