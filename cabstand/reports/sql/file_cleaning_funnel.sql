SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (basic_fault IS NULL) AS after_basic,
       after_basic - count(*) FILTER (reason = 'duplicate') AS after_dedup,
       after_dedup - count(*) FILTER (reason = 'amount') AS after_amount,
       after_amount - count(*) FILTER (reason = 'speed') AS after_speed,
       after_speed / raw_rows AS kept_share
FROM {{judged_trips}}
GROUP BY source_file
