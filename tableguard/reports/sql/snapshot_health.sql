SELECT schema_name, table_name AS backup_name,
    CASE WHEN r.table_name IS NULL THEN 'UNRECORDED' WHEN l.table_name IS NULL THEN 'GONE' ELSE 'OK' END AS health,
    size_bytes
FROM (
    SELECT DISTINCT lower(schema_name) AS schema_name, lower(string_split(backup_table, '.')[-1]) AS table_name
    FROM snapshot_records) r
FULL JOIN listed_tables l USING (schema_name, table_name)
WHERE r.table_name IS NOT NULL OR contains(l.table_name, '_backup_')
