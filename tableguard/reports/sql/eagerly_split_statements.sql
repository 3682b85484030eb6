SELECT script_id, seq, string_agg(line, ' ' ORDER BY line_no) AS statement
FROM (
    SELECT *, count(*) FILTER (contains(line, ';')) OVER earlier AS seq
    FROM script_lines
    WINDOW earlier AS (PARTITION BY script_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY script_id, seq
