WITH RECURSIVE renames AS (
    SELECT h.*, n.version AS next_version, n.operation AS next_operation
    FROM table_change_history h
    LEFT JOIN table_change_history n ON n.schema_name = h.schema_name AND n.table_name = h.renamed_to
        AND n.logged_at > h.logged_at AND (n.operation = 'DROP' OR n.renamed_to IS NOT NULL)
    WHERE h.renamed_to IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h.schema_name, h.table_name, h.version ORDER BY n.version) = 1),
walk AS (
    SELECT schema_name, table_name, version, renamed_to AS final_name, 1::BIGINT AS n_renames,
        next_operation IS NOT NULL AS dropped
    FROM renames
    WHERE next_operation IS DISTINCT FROM 'ALTER'
    UNION ALL
    SELECT r.schema_name, r.table_name, r.version, final_name, n_renames + 1, dropped
    FROM walk w
    JOIN renames r ON r.schema_name = w.schema_name AND r.renamed_to = w.table_name AND r.next_version = w.version)
SELECT * FROM walk
