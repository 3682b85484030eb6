SELECT schema_name, commit_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_statements,
    bool_or(status = 'FAILED') AS failed
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY schema_name, commit_id ORDER BY logged_at) AS attempt
    FROM (
        SELECT * REPLACE (lower(schema_name) AS schema_name), logged_at - INTERVAL 5 MINUTE
            > lag(logged_at) OVER (PARTITION BY lower(schema_name), commit_id ORDER BY logged_at) AS after_pause
        FROM executions))
GROUP BY schema_name, commit_id, attempt
