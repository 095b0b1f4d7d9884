SELECT filename, reason IS NULL AS is_valid, reason FROM {{schema_verdicts}}
