SELECT file_id, coalesce(list(label ORDER BY pos) FILTER (pos IS NOT NULL), []) AS labels,
    count(pos) - count(verdict) AS n_fallback, bool_or(label = 'irreversible') AS needs_approval
FROM readable_changesets
LEFT JOIN (
    SELECT *, coalesce(verdict, CASE WHEN ddl_type = 'DROP' THEN 'irreversible' ELSE 'reversible' END) AS label
    FROM read_changesets LEFT JOIN model_verdicts USING (statement)) USING (file_id)
GROUP BY file_id
