WITH versions AS (
    SELECT script_id,
        lag(script_id) OVER (PARTITION BY schema_name, file_path ORDER BY pushed_at, script_id) AS previous_id
    FROM change_scripts),
texts AS (SELECT script_id, statement, count(*) AS n FROM split_statements GROUP BY ALL),
shared AS (
    SELECT v.*, (
        SELECT coalesce(sum(least(a.n, b.n)), 0)::BIGINT
        FROM texts a JOIN texts b USING (statement)
        WHERE a.script_id = v.script_id AND b.script_id = v.previous_id) AS n_replayed
    FROM versions v)
SELECT *,
    (SELECT count(*) FROM split_statements x WHERE x.script_id = s.script_id) - n_replayed AS n_new,
    (SELECT count(*) FROM split_statements x WHERE x.script_id = s.previous_id) - n_replayed AS n_removed
FROM shared s
