SELECT schema_name, table_name, row_number() OVER timeline AS version,
    upper(regexp_extract(statement, '[^\s]+')) AS operation,
    lower(nullif(regexp_extract(statement, '(?i)^ALTER\s+TABLE\s+(?:IF\s+EXISTS\s+|IF\s+NOT\s+EXISTS\s+)?'
        || '[^\s;(]+\s+RENAME\s+TO\s+([^\s;(]+)', 1), '')) AS renamed_to,
    commit_id, statement, logged_at, lead(logged_at) OVER timeline AS valid_to
FROM (
    SELECT DISTINCT lower(schema_name) AS schema_name, logged_at, commit_id, statement,
        lower(nullif(regexp_extract(statement, '(?i)^(?:CREATE|CREATE\s+OR\s+REPLACE|ALTER|TRUNCATE|DROP)\s+TABLE\s+'
            || '(?:IF\s+EXISTS\s+|IF\s+NOT\s+EXISTS\s+)?([^\s;(]+)', 1), '')) AS table_name
    FROM audit_log
    WHERE status = 'SUCCESS')
WHERE table_name IS NOT NULL
WINDOW timeline AS (PARTITION BY schema_name, table_name ORDER BY logged_at, commit_id, statement)
