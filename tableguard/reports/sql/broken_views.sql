SELECT * EXCLUDE (parts)
FROM (SELECT *, [schema_name] || string_split(source_name, '.') AS parts FROM drop_impact) i
WHERE EXISTS (SELECT 1 FROM listed_tables l WHERE l.schema_name = i.schema_name AND table_name = view_name)
    AND EXISTS (SELECT 1 FROM listed_tables l WHERE l.schema_name = parts[-2])
    AND NOT EXISTS (SELECT 1 FROM listed_tables l WHERE l.schema_name = parts[-2] AND table_name = parts[-1])
