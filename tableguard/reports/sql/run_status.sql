SELECT script_id, seq, coalesce(a.status, 'NOT_RUN') AS status, logged_at,
    coalesce(bool_or(a.status = 'FAILED') OVER (PARTITION BY script_id), false) AS run_failed
FROM numbered_statements
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY commit_id, statement ORDER BY logged_at, status) AS k FROM executions
) a USING (commit_id, statement, k)
