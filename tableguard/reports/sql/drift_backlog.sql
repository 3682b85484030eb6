SELECT f.*, l.table_name IS NOT NULL AS still_listed, size_bytes
FROM (
    SELECT lower(schema_name) AS schema_name, lower(statement[22:]) AS table_name, count(*) AS n_reports,
        min(logged_at) AS first_reported_at, max(logged_at) AS last_reported_at
    FROM (SELECT DISTINCT * FROM audit_log)
    WHERE action = 'DRIFT_EXTRA_TABLE' AND starts_with(statement, 'DROP TABLE IF EXISTS ')
    GROUP BY 1, 2) f
LEFT JOIN listed_tables l USING (schema_name, table_name)
