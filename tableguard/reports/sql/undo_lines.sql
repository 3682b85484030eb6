SELECT statement, ddl_type, lower(t) AS table_name,
    CASE
        WHEN ddl_type = 'CREATE' THEN 'DROP TABLE IF EXISTS ' || t || ';'
        WHEN ddl_type = 'DROP' THEN '-- Metadata not found for DROP: manual restore required'
        WHEN ddl_type <> 'ALTER' THEN '-- Unsupported DDL type: ' || ddl_type
        WHEN t IS NULL THEN '-- Could not detect table name for ALTER'
        WHEN added <> '' THEN format('ALTER TABLE {} DROP COLUMN {};', t, added)
        WHEN renamed.a <> '' THEN format('ALTER TABLE {} RENAME COLUMN {} TO {};', t, renamed.b, renamed.a)
        WHEN drops_column THEN '-- DROP COLUMN detected on ' || t || ': manual restore required'
        ELSE '-- Unsupported ALTER operation on ' || t
    END AS undo_text
FROM (
    SELECT *,
        nullif(CASE ddl_type
            WHEN 'CREATE' THEN regexp_extract(statement, '(?i)CREATE TABLE\s+(?:IF NOT EXISTS\s+)?([^\s;(]+)', 1)
            WHEN 'ALTER' THEN regexp_extract(statement, '(?i)ALTER TABLE\s+([^\s;]+)', 1) END, '') AS t,
        regexp_extract(statement, '(?i)ADD COLUMN\s+([^\s;]+)', 1) AS added,
        regexp_extract(statement, '(?i)RENAME COLUMN\s+([^\s;]+)\s+TO\s+([^\s;]+)', ['a', 'b']) AS renamed,
        regexp_matches(statement, '(?i)DROP COLUMN\s+[^\s;]') AS drops_column
    FROM (SELECT statement, ddl_type FROM detect_ddl UNION SELECT statement, ddl_type FROM read_changesets))
