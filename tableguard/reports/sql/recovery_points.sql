SELECT h.schema_name, table_name, version, logged_at, backup_table,
    date_sub('second', taken_at, logged_at) AS age_seconds
FROM table_change_history h
LEFT JOIN (SELECT * FROM snapshot_records JOIN stamp_times USING (stamp)) r
    ON lower(r.schema_name) = h.schema_name AND lower(original_table) = table_name AND taken_at <= logged_at
WHERE operation IN ('DROP', 'TRUNCATE')
QUALIFY row_number() OVER (PARTITION BY h.schema_name, table_name, version ORDER BY stamp DESC, backup_table) = 1
