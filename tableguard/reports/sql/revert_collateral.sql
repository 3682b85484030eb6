SELECT revert_commit, schema_name, table_name, count(*) AS n_changes, count(DISTINCT h.commit_id) AS n_commits,
    min(logged_at) AS first_lost_at
FROM revert_restore_plan JOIN stamp_times USING (stamp) JOIN table_change_history h USING (schema_name, table_name)
JOIN git_commits c ON c.commit_id = revert_commit
WHERE logged_at > taken_at AND logged_at <= committed_at AND h.commit_id NOT IN (revert_commit, reverted_commit)
GROUP BY ALL
