SELECT script_id, commit_id,
    (SELECT count(*) FROM split_statements x WHERE x.script_id = s.script_id) AS n_statements,
    (SELECT count(*) FROM detect_ddl x WHERE x.script_id = s.script_id) AS n_ddl,
    script_id IN (SELECT script_id FROM detect_ddl WHERE ddl_type = 'DROP') AS is_drop,
    script_id IN (SELECT script_id FROM risky_targets x WHERE x.destroys_data) AS destroys_data
FROM change_scripts s
