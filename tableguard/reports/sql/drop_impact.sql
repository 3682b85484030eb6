WITH RECURSIVE definitions AS (
    SELECT lower(schema_name) AS schema_name, statement, lower(nullif(regexp_extract(statement,
        '(?i)^(?:CREATE|CREATE\s+OR\s+REPLACE|DROP)\s+VIEW\s+'
        || '(?:IF\s+EXISTS\s+|IF\s+NOT\s+EXISTS\s+)?([A-Za-z0-9_.]+)', 1), '')) AS view_name
    FROM audit_log
    WHERE status = 'SUCCESS' AND view_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(schema_name), view_name ORDER BY logged_at DESC, statement DESC) = 1),
edges AS (
    SELECT DISTINCT schema_name, view_name,
        lower(unnest(regexp_extract_all(statement, '(?i)\s+(?:FROM|JOIN)\s+([A-Za-z0-9_.]+)', 1))) AS source_name
    FROM definitions
    WHERE upper(regexp_extract(statement, '[^\s]+')) = 'CREATE'),
walk (schema_name, source_name, view_name, distance) USING KEY (schema_name, source_name, view_name) AS (
    SELECT schema_name, source_name, view_name, 1 FROM edges
    UNION ALL
    SELECT DISTINCT w.schema_name, w.source_name, e.view_name, w.distance + 1
    FROM walk w JOIN edges e ON e.schema_name = w.schema_name AND e.source_name = w.view_name
    ANTI JOIN recurring.walk seen
        ON seen.schema_name = w.schema_name AND seen.source_name = w.source_name AND seen.view_name = e.view_name)
SELECT * FROM walk WHERE source_name <> view_name
