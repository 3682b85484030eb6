SELECT schema_name, table_name, h.version, h.commit_id, count(*) AS n_rival_changes,
    count(DISTINCT r.commit_id) AS n_rival_commits
FROM table_change_history h JOIN table_change_history r USING (schema_name, table_name)
WHERE r.commit_id <> h.commit_id AND r.logged_at BETWEEN h.logged_at - INTERVAL 60 MINUTE AND h.logged_at
GROUP BY ALL
