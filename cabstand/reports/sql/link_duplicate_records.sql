WITH RECURSIVE records AS (
    SELECT source_file, row_index,
           dense_rank() OVER (ORDER BY tpep_pickup_datetime, pulocationid, dolocationid, vendorid)
               AS trip,
           dense_rank() OVER (ORDER BY tpep_pickup_datetime, pulocationid, dolocationid,
                                       tpep_dropoff_datetime, total_amount) AS charge
    FROM {{keyed_trips}}
), links AS (
    SELECT DISTINCT trip, charge FROM records
), reachable(trip, other) AS (
    SELECT trip, trip FROM links
    UNION
    SELECT r.trip, b.trip
    FROM reachable r
    JOIN links a ON a.trip = r.other
    JOIN links b ON b.charge = a.charge
), components AS (
    SELECT trip, min(other) AS component FROM reachable GROUP BY trip
)
SELECT source_file, row_index,
       first_value(source_file) OVER in_order AS group_file,
       first_value(row_index) OVER in_order AS group_row_index,
       count(*) OVER (PARTITION BY component) AS group_size
FROM records
JOIN components USING (trip)
WINDOW in_order AS (PARTITION BY component ORDER BY source_file, row_index)
QUALIFY group_size > 1
