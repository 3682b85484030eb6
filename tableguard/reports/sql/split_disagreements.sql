SELECT script_id, count(e.statement) AS n_executed, count(r.statement) AS n_reviewed,
    min(seq) FILTER (e.statement IS DISTINCT FROM r.statement) AS first_diff_seq,
    count(*) FILTER (upper(regexp_extract(e.statement, '[^\s]+')) = 'DROP') AS drops_executed,
    count(*) FILTER (upper(regexp_extract(r.statement, '[^\s]+')) = 'DROP') AS drops_reviewed
FROM split_statements e FULL JOIN eagerly_split_statements r USING (script_id, seq)
GROUP BY script_id
HAVING first_diff_seq IS NOT NULL
