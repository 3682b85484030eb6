SELECT commit_id, starts_with(regexp_replace(message, '^\s+|\s+$', '', 'g'), 'Revert "') AS is_revert,
    CASE WHEN is_revert THEN lower(nullif(regexp_extract(message, 'This reverts commit ([0-9a-fA-F]{40})', 1), ''))
    END AS reverted_commit
FROM git_commits
