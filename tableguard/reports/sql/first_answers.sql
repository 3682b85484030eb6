SELECT script_id, answered_at, approved
FROM approvals JOIN change_scripts USING (script_id)
WHERE approved IS NOT NULL AND answered_at BETWEEN pushed_at AND pushed_at + INTERVAL 1440 MINUTE
QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY answered_at, approved) = 1
