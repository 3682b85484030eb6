SELECT lower(schema_name) AS schema_name, date_trunc('month', logged_at)::DATE AS month_start,
    count(*) FILTER (action = 'EXECUTE') AS n_statements,
    count(*) FILTER (action = 'EXECUTE' AND status = 'FAILED') AS n_failed,
    count(DISTINCT commit_id) FILTER (action = 'EXECUTE') AS n_commits,
    count(DISTINCT commit_id) FILTER (action = 'EXECUTE' AND status = 'FAILED') AS n_failed_commits,
    n_failed_commits / nullif(n_commits, 0) AS failure_rate,
    count(*) FILTER (action = 'AUTO_CREATE' AND status = 'SUCCESS') AS n_auto_created,
    count(*) FILTER (action = 'DRIFT_EXTRA_TABLE') AS n_drift_findings
FROM (SELECT DISTINCT * FROM audit_log)
GROUP BY 1, 2
