SELECT script_id, seq,
    upper(nullif(regexp_extract(statement, '(?i)^(DROP|ALTER|TRUNCATE)', 1), '')) AS operation,
    lower(nullif(regexp_extract(statement,
        '(?i)^(?:DROP|ALTER|TRUNCATE)\s+TABLE\s+(?:IF\s+EXISTS\s+)?([^\s;]*)', 1), '')) AS table_name,
    operation <> 'ALTER' OR nullif(regexp_extract(statement, '(?i)(DROP\s+COLUMN)', 1), '') IS NOT NULL AS destroys_data
FROM split_statements
WHERE nullif(regexp_extract(statement, '(?i)^(DROP\s+TABLE|ALTER\s+TABLE|TRUNCATE)', 1), '') IS NOT NULL
