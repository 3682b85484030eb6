SELECT p.script_id, p.table_name, destroys_data,
    CASE WHEN count(r.stamp) = 0 THEN 'NO_RECORD' WHEN bool_or(health = 'OK') THEN 'COVERED' ELSE 'COPY_GONE'
    END AS coverage
FROM snapshot_plan p JOIN run_status USING (script_id, seq)
LEFT JOIN snapshot_records r ON r.script_id = p.script_id AND lower(r.original_table) = p.table_name
LEFT JOIN snapshot_health h
    ON h.schema_name = lower(r.schema_name) AND h.backup_name = lower(string_split(r.backup_table, '.')[-1])
WHERE status = 'SUCCESS'
GROUP BY 1, 2, 3
