SELECT c.script_id,
    coalesce(string_agg(undo_text, chr(10) ORDER BY seq DESC, sub), '-- No rollback required') AS rollback_sql,
    count(undo_text) AS n_steps, count(*) FILTER (starts_with(undo_text, '--')) AS n_notes
FROM change_scripts c LEFT JOIN undo_steps s ON s.script_id = c.script_id AND superseded_at IS NULL
GROUP BY c.script_id
