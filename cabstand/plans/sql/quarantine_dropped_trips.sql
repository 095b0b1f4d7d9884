SELECT source_file, row_index, reason,
       CASE WHEN reason = 'duplicate' THEN first_copy END AS duplicate_of
FROM {{judged_trips}}
WHERE reason IS NOT NULL
