SELECT script_id, seq, table_name, undo_text
FROM detect_ddl JOIN undo_lines USING (statement, ddl_type)
WHERE ddl_type <> 'DROP' AND undo_text IS NOT NULL
