SELECT script_id, min(logged_at) AS first_run_at, answered_at AS approved_at,
    date_diff('microsecond', min(logged_at), answered_at) // 1000000 AS lead_seconds,
    count(*) AS n_early, count(*) FILTER (status = 'SUCCESS') AS n_succeeded
FROM (SELECT DISTINCT * FROM statement_runs) JOIN first_answers USING (script_id)
WHERE approved AND logged_at < answered_at
GROUP BY script_id, answered_at
