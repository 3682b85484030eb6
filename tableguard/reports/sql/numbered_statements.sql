SELECT script_id, commit_id, seq, statement, row_number() OVER (PARTITION BY script_id, statement ORDER BY seq) AS k
FROM split_statements JOIN change_scripts USING (script_id)
