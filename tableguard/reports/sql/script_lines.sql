SELECT script_id, line_no, line
FROM (
    SELECT script_id, generate_subscripts(lines, 1) AS line_no,
        regexp_replace(unnest(lines), '^\s+|\s+$', '', 'g') AS line
    FROM (
        SELECT script_id, string_split_regex(sql_text, '\r\n|[\n-\r\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]') AS lines
        FROM change_scripts))
WHERE line <> '' AND NOT starts_with(line, '--')
