SELECT p.script_id, resume_seq AS n_applied,
    coalesce(string_agg(undo_text, chr(10) ORDER BY seq DESC, sub), '-- No rollback required') AS rollback_sql,
    count(undo_text) AS n_steps, count(*) FILTER (starts_with(undo_text, '--')) AS n_notes
FROM resume_plan p
LEFT JOIN undo_steps s
    ON s.script_id = p.script_id AND seq < resume_seq AND coalesce(superseded_at, resume_seq) >= resume_seq
GROUP BY p.script_id, resume_seq
