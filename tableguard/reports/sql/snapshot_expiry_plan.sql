SELECT schema_name, table_name AS backup_table, original_table, arg_max(table_name, stamp) OVER same AS kept_table,
    size_bytes, 'DROP TABLE IF EXISTS ' || table_name AS statement
FROM (
    SELECT *, table_name[:-24] AS original_table, table_name[-15:] AS stamp
    FROM listed_tables
    WHERE regexp_full_match(table_name, '(?s).+_backup_\d{8}_\d{6}'))
WINDOW same AS (PARTITION BY schema_name, original_table)
QUALIFY stamp < '20241202_000000' AND stamp < max(stamp) OVER same
