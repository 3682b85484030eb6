SELECT lower(schema_name) AS schema_name, lower(table_name) AS table_name, max(size_bytes) AS size_bytes
FROM live_tables
WHERE NOT is_temporary
GROUP BY 1, 2
