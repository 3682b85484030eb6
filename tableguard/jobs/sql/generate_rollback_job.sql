SELECT file_id, coalesce(string_agg(undo_text, chr(10) ORDER BY pos DESC), '-- No rollback required') AS rollback_sql,
    count(undo_text) AS n_lines
FROM readable_changesets LEFT JOIN read_changesets USING (file_id) LEFT JOIN undo_lines USING (statement, ddl_type)
GROUP BY file_id
