-- Each saved document with its body as JSON, or null if the body is not valid.
SELECT doc_id, doc_name, try_cast(body AS JSON) AS doc FROM state_files
