-- superseded_at is the first later restore that makes the step wrong.
SELECT *, (
    SELECT min(r.seq) FROM restore_plan r JOIN snapshot_plan p USING (script_id, table_name)
    WHERE r.script_id = s.script_id AND r.table_name = s.table_name AND r.sub = 1 AND p.seq <= s.seq AND s.seq < r.seq
    ) AS superseded_at
FROM (SELECT *, 0 AS sub FROM invert_ddl UNION ALL BY NAME SELECT * FROM restore_plan) s
