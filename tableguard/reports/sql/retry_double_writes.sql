SELECT script_id, seq, lower(schema_name) AS schema_name, table_name, count(*) AS n_applied,
    min(applied_at) AS first_applied_at, max(applied_at) AS last_applied_at
FROM (
    SELECT *, lower(regexp_extract(statement, '(?i)^INSERT\s+INTO\s+(?:TABLE\s+)?([^\s;(]+)', 1)) AS table_name
    FROM split_statements)
JOIN change_scripts USING (script_id)
JOIN (
    SELECT script_id, seq, min(logged_at) AS applied_at FROM statement_runs WHERE status = 'SUCCESS'
    GROUP BY script_id, seq, attempt) USING (script_id, seq)
WHERE table_name <> ''
GROUP BY ALL HAVING count(*) > 1
