-- The first row of each trip in each listed file, with the time at which the file was delivered.
SELECT t.*, modified_at
FROM {{keyed_trips}} t
JOIN inbox_files ON filename = source_file
QUALIFY row_number() OVER (
    PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid, source_file
    ORDER BY row_index
) = 1
