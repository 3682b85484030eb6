SELECT *
FROM (
    SELECT script_id, seq,
        replace(replace(upper(regexp_extract(statement, '[^\s]+')),
            'INSERT', 'OVERWRITE'), 'CREATE', 'REPLACE') AS operation,
        lower(nullif(regexp_extract(statement,
            '(?i)^(?:DELETE\s+FROM|UPDATE|MERGE\s+INTO|INSERT\s+OVERWRITE\s+TABLE|INSERT\s+OVERWRITE'
            || '|CREATE\s+OR\s+REPLACE\s+TABLE)\s+([^\s;(]+)', 1), '')) AS table_name
    FROM split_statements) c
WHERE table_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM snapshot_plan p WHERE p.script_id = c.script_id AND p.table_name = c.table_name AND p.seq < c.seq)
