WITH entries AS (
    SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT doc_id, json_extract(doc, '$[*]') AS items
          FROM {{state_documents}}
          WHERE doc_name = 'validation_log.json')
)
SELECT doc_id, place::INTEGER AS entry_no, item ->> '$.filename' AS filename,
       item ->> '$.reason' AS reason, try_cast(item ->> '$.timestamp' AS TIMESTAMP) AS logged_at
FROM entries
