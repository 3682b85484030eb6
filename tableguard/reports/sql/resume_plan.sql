WITH stops AS (
    SELECT * FROM numbered_statements s
    WHERE commit_id IN (SELECT commit_id FROM executions) AND k > (
        SELECT count(*) FROM executions a
        WHERE a.commit_id = s.commit_id AND a.statement = s.statement AND status = 'SUCCESS')
    QUALIFY seq = min(seq) OVER (PARTITION BY script_id))
SELECT script_id, seq AS resume_seq,
    CASE WHEN EXISTS (
        SELECT 1 FROM executions a WHERE a.commit_id = s.commit_id AND a.statement = s.statement AND status = 'FAILED')
        THEN 'FAILED' ELSE 'INTERRUPTED' END AS stop_reason,
    (SELECT count(*) FROM split_statements x WHERE x.script_id = s.script_id AND x.seq >= s.seq) AS n_remaining,
    (SELECT string_agg(x.statement, chr(10) ORDER BY x.seq) FROM split_statements x
        WHERE x.script_id = s.script_id AND x.seq >= s.seq) AS remaining_sql
FROM stops s
