SELECT commit_id, script_id, decision, count(*) AS n_attempted, count(*) FILTER (status = 'SUCCESS') AS n_succeeded,
    min(logged_at) AS first_run_at
FROM executions JOIN (
    SELECT commit_id, min(script_id) AS script_id, arg_min(d.decision, script_id) AS decision
    FROM release_decision d JOIN change_scripts USING (script_id)
    GROUP BY commit_id
    HAVING NOT bool_or(d.decision = 'EXECUTE')) USING (commit_id)
GROUP BY ALL
