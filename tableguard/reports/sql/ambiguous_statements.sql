SELECT *
FROM (
    SELECT script_id, seq,
        list_contains(tokens, '--') AS has_line_comment,
        list_contains(tokens, '/*') AS has_block_comment,
        list_contains(tokens[:-2], ';') AS has_inner_semicolon,
        regexp_matches(tokens[-1], '^[''"`]')
            AND NOT regexp_full_match(tokens[-1], '(?s)''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|`[^`]*`') AS has_open_quote
    FROM (
        SELECT *, regexp_extract_all(
            statement, '(?s)''(?:[^''\\]|\\.?)*''?|"(?:[^"\\]|\\.?)*"?|`[^`]*`?|--|/\*|\w+|.') AS tokens
        FROM split_statements))
WHERE has_line_comment OR has_block_comment OR has_inner_semicolon OR has_open_quote
