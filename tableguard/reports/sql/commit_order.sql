WITH RECURSIVE commits AS (
    SELECT *, (commit_id IN (SELECT commit_id FROM change_scripts))::BIGINT AS pushed FROM git_commits),
walk AS (
    SELECT commit_id, commit_id AS root_id, 0::BIGINT AS depth, pushed AS n_pushes
    FROM commits
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT commit_id FROM commits)
    UNION ALL
    SELECT c.commit_id, root_id, depth + 1, n_pushes + pushed FROM walk JOIN commits c ON c.parent_id = walk.commit_id)
SELECT commit_id, root_id, depth, n_pushes FROM commits LEFT JOIN walk USING (commit_id)
