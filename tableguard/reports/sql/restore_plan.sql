WITH drops AS (
    SELECT script_id, seq, table_name, (
        SELECT first(backup_table ORDER BY stamp, backup_table) FROM snapshot_records r
        WHERE r.script_id = d.script_id AND lower(r.original_table) = t.table_name) AS backup
    FROM detect_ddl d LEFT JOIN risky_targets t USING (script_id, seq)
    WHERE ddl_type = 'DROP')
SELECT script_id, seq, 0 AS sub, table_name,
    CASE WHEN backup IS NULL THEN '-- Metadata not found for DROP: manual restore required'
        ELSE 'DROP TABLE IF EXISTS ' || table_name || ';' END AS undo_text
FROM drops
UNION ALL
SELECT script_id, seq, 1, table_name, 'CREATE TABLE ' || table_name || ' AS SELECT * FROM ' || backup || ';'
FROM drops
WHERE backup IS NOT NULL
