WITH payments AS (
    SELECT source_file, row_index, total_amount,
           row(source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
               pulocationid, dolocationid, abs(total_amount)) AS payment
    FROM trips
    WHERE isfinite(total_amount)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY payment, sign(total_amount) ORDER BY row_index) AS turn
    FROM payments
)
SELECT r.source_file, r.row_index, -r.total_amount AS refund_amount,
       c.row_index AS charge_row_index, r.row_index < c.row_index AS refund_first
FROM (SELECT * FROM turns WHERE total_amount < 0) r
LEFT JOIN (SELECT * FROM turns WHERE total_amount > 0) c
       ON r.payment IS NOT DISTINCT FROM c.payment AND r.turn = c.turn
