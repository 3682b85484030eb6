SELECT script_id, commit_id, n_ddl, is_drop, destroys_data, rollback_sql
FROM script_risk JOIN rollback_script USING (script_id)
