WITH RECURSIVE walk AS (
    SELECT commit_id, commit_id AS origin_commit, 0::BIGINT AS depth FROM flag_reverts WHERE NOT is_revert
    UNION ALL
    SELECT r.commit_id, origin_commit, depth + 1 FROM walk JOIN flag_reverts r ON r.reverted_commit = walk.commit_id)
SELECT commit_id, origin_commit, depth,
    CASE depth % 2 WHEN 1 THEN 'UNDOES' WHEN 0 THEN 'REAPPLIES' ELSE 'UNKNOWN' END AS net_effect
FROM flag_reverts LEFT JOIN walk USING (commit_id)
WHERE is_revert
