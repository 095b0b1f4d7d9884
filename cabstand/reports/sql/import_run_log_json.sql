WITH runs AS (
    SELECT doc_id, unnest(items) AS run, generate_subscripts(items, 1)::INTEGER AS run_no
    FROM (SELECT doc_id, json_extract(doc, '$[*]') AS items
          FROM {{state_documents}}
          WHERE doc_name = 'performance_log.json')
), steps AS (
    SELECT doc_id, run_no, unnest(items) AS step, generate_subscripts(items, 1) AS place
    FROM (SELECT doc_id, run_no, json_extract(run, '$.stages[*]') AS items FROM runs)
)
SELECT doc_id, run_no, coalesce(place, 0)::INTEGER AS stage_no,
       run ->> '$.run_id' AS run_id, run ->> '$.run_type' AS run_type,
       try_cast(run ->> '$.total_elapsed_seconds' AS DOUBLE) AS total_elapsed_seconds,
       step ->> '$.stage' AS stage,
       try_cast(step ->> '$.elapsed_seconds' AS DOUBLE) AS elapsed_seconds,
       try_cast(step ->> '$.row_count' AS BIGINT) AS row_count,
       step ->> '$.notes' AS notes
FROM runs
LEFT JOIN steps USING (doc_id, run_no)
