SELECT file_id, document, json_extract(document, '$.ddls[*]') AS elements
FROM (SELECT file_id, try_cast(json_text AS JSON) AS document FROM changeset_files)
WHERE json_type(document) = 'OBJECT' AND coalesce(json_type(document, '$.ddls'), 'ARRAY') = 'ARRAY'
    AND len(list_filter(elements, lambda e: json_type(e, '$.statement') IS DISTINCT FROM 'VARCHAR')) = 0
