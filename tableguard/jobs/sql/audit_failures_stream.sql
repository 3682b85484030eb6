SELECT lower(schema_name) AS schema_name, date_trunc('hour', logged_at) AS hour_start,
    count(*) FILTER (status = 'FAILED') AS n_failed, count(*) FILTER (status IN ('SUCCESS', 'FAILED')) AS n_attempts,
    min(logged_at) FILTER (status = 'FAILED') AS first_failed_at
FROM (SELECT DISTINCT * FROM audit_log)
GROUP BY 1, 2
HAVING n_failed > 0
