SELECT script_id, CASE WHEN d.statements IS NOT NULL THEN commit_id END AS commit_id,
    coalesce(d.statements, []) AS statements, coalesce(d.ddl_types, []) AS ddl_types,
    coalesce(list_contains(d.ddl_types, 'DROP'), false) AS is_drop, coalesce(is_revert, false) AS is_revert
FROM change_scripts LEFT JOIN flag_reverts USING (commit_id)
LEFT JOIN (
    SELECT script_id, list(statement ORDER BY seq) AS statements,
        list(upper(regexp_extract(statement, '[^\s]+')) ORDER BY seq) AS ddl_types
    FROM eagerly_split_statements
    WHERE regexp_matches(upper(statement), '^(CREATE|ALTER|DROP)')
    GROUP BY script_id) d USING (script_id)
