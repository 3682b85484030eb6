SELECT script_id, seq, statement, upper(regexp_extract(statement, '[^\s]+')) AS ddl_type,
    CASE WHEN ddl_type = 'DROP' THEN 'irreversible' ELSE 'reversible' END AS classification
FROM split_statements
WHERE regexp_matches(upper(statement), '^(CREATE|ALTER|DROP)')
