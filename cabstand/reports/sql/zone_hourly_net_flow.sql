WITH movements AS (
    SELECT unnest([pulocationid, dolocationid])::INTEGER AS locationid,
           date_trunc('hour', unnest([tpep_pickup_datetime, tpep_dropoff_datetime])) AS hour_start,
           unnest([-1, 1]) AS flow
    FROM trips
    WHERE tpep_pickup_datetime <= tpep_dropoff_datetime
      AND pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
)
SELECT locationid, hour_start, count(*) FILTER (flow < 0) AS departures,
       count(*) FILTER (flow > 0) AS arrivals, sum(flow)::BIGINT AS net_flow,
       (sum(sum(flow)) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_balance
FROM movements
GROUP BY locationid, hour_start
