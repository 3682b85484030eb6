SELECT file_id, pos,
    CASE WHEN json_type(document, '$.commit_id') = 'VARCHAR' THEN document ->> '$.commit_id' END AS commit_id,
    element ->> '$.statement' AS statement,
    CASE WHEN json_type(element, '$.type') = 'VARCHAR' THEN upper(element ->> '$.type') ELSE '' END AS ddl_type
FROM (
    SELECT *, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS element
    FROM readable_changesets)
