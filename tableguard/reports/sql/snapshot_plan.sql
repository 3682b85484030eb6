SELECT script_id, table_name, min(seq) AS seq, count(*) AS n_risky, bool_or(destroys_data) AS destroys_data
FROM risky_targets
WHERE table_name IS NOT NULL
GROUP BY script_id, table_name
