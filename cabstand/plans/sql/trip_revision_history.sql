WITH changes AS (
    SELECT *
    FROM {{trip_offers}}
    WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid
                    ORDER BY modified_at, source_file)
    QUALIFY row_number() OVER trip = 1
         OR tpep_dropoff_datetime IS DISTINCT FROM lag(tpep_dropoff_datetime) OVER trip
         OR passenger_count IS DISTINCT FROM lag(passenger_count) OVER trip
         OR trip_distance IS DISTINCT FROM lag(trip_distance) OVER trip
         OR total_amount IS DISTINCT FROM lag(total_amount) OVER trip
)
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid,
       (row_number() OVER history)::INTEGER AS version_no,
       tpep_dropoff_datetime, passenger_count, trip_distance, total_amount, source_file,
       modified_at AS valid_from, lead(modified_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid
                   ORDER BY modified_at, source_file)
