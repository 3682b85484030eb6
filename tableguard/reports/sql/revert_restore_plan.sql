SELECT c.commit_id AS revert_commit, lower(r.schema_name) AS schema_name, lower(original_table) AS table_name,
    reverted_commit, stamp, backup_table, l.table_name IS NOT NULL AS restorable
FROM flag_reverts c JOIN snapshot_records r ON r.commit_id = reverted_commit
LEFT JOIN listed_tables l
    ON l.schema_name = lower(r.schema_name) AND l.table_name = lower(string_split(backup_table, '.')[-1])
QUALIFY row_number() OVER (
    PARTITION BY c.commit_id, lower(r.schema_name), lower(original_table) ORDER BY stamp, backup_table) = 1
