WITH deployments AS (
    SELECT schema_name, commit_id, logged_at AS ended_at, bool_or(status = 'FAILED') AS failed
    FROM (SELECT * REPLACE (lower(schema_name) AS schema_name) FROM executions)
    GROUP BY 1, 2, 3
    QUALIFY logged_at = max(logged_at) OVER (PARTITION BY schema_name, commit_id)),
ordered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER timeline AS streak, lead(ended_at) OVER timeline AS next_end
    FROM deployments
    WINDOW timeline AS (PARTITION BY schema_name ORDER BY ended_at, commit_id))
SELECT schema_name, first(commit_id ORDER BY ended_at, commit_id) AS first_commit, min(ended_at) AS failed_at,
    count(*) AS n_failed, last(next_end ORDER BY ended_at, commit_id) AS recovered_at,
    date_sub('second', failed_at, recovered_at) AS recovery_seconds
FROM ordered
WHERE failed
GROUP BY schema_name, streak
