WITH manifests AS (
    SELECT doc_id, doc, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
           json_extract(doc, '$.processed_files[*]') AS items
    FROM {{state_documents}}
    WHERE doc_name = 'manifest.json'
), entries AS (
    SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM manifests
)
SELECT doc_id, coalesce(place, 0)::INTEGER AS entry_no, readable,
       item ->> '$.filename' AS filename,
       try_cast(item ->> '$.row_count' AS BIGINT) AS row_count,
       try_cast(item ->> '$.processed_at' AS TIMESTAMP) AS processed_at,
       CASE WHEN readable THEN doc ->> '$.last_processed' ELSE '' END AS last_processed,
       try_cast(doc ->> '$.last_update' AS TIMESTAMP) AS last_update
FROM manifests
LEFT JOIN entries USING (doc_id)
