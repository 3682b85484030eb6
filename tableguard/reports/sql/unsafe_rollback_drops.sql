SELECT script_id, seq, h.table_name, h.commit_id AS last_commit, logged_at AS last_changed_at
FROM split_statements s JOIN change_scripts c USING (script_id)
JOIN table_change_history h ON h.schema_name = lower(c.schema_name) AND logged_at < pushed_at
    AND h.table_name = lower(regexp_extract(s.statement, '(?i)^CREATE\s+TABLE\s+IF\s+NOT\s+EXISTS\s+([^\s;(]+)', 1))
QUALIFY version = max(version) OVER (PARTITION BY script_id, seq) AND operation <> 'DROP' AND renamed_to IS NULL
