SELECT script_id,
    CASE WHEN approved THEN 'APPROVED' WHEN NOT approved THEN 'REFUSED' ELSE 'NONE' END AS approval,
    CASE WHEN is_revert THEN 'RESTORE' WHEN n_ddl = 0 THEN 'SKIP' WHEN approved OR NOT is_drop THEN 'EXECUTE'
        ELSE 'BLOCKED' END AS decision,
    CASE WHEN decision = 'EXECUTE' AND destroys_data AND approval <> 'APPROVED' THEN 'BLOCKED'
        ELSE decision END AS strict_decision
FROM script_risk LEFT JOIN flag_reverts USING (commit_id) LEFT JOIN first_answers USING (script_id)
