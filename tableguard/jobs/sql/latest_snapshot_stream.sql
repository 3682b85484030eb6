SELECT lower(catalog_name) AS catalog_name, lower(schema_name) AS schema_name, lower(original_table) AS table_name,
    stamp, backup_table, script_id
FROM snapshot_records
QUALIFY row_number() OVER (
    PARTITION BY lower(catalog_name), lower(schema_name), lower(original_table)
    ORDER BY stamp DESC, backup_table DESC, script_id DESC NULLS LAST) = 1
