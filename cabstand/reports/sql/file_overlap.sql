WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS file_keys
    FROM (SELECT DISTINCT source_file, vendorid, tpep_pickup_datetime, pulocationid, dolocationid
          FROM {{keyed_trips}})
)
SELECT a.source_file AS file_a, b.source_file AS file_b,
       a.file_keys AS keys_a, b.file_keys AS keys_b, count(*) AS shared_keys,
       shared_keys / (keys_a + keys_b - shared_keys) AS jaccard,
       shared_keys / least(keys_a, keys_b) AS containment
FROM held a
JOIN held b USING (tpep_pickup_datetime, pulocationid, dolocationid)
WHERE a.vendorid IS NOT DISTINCT FROM b.vendorid AND a.source_file < b.source_file
GROUP BY 1, 2, 3, 4
