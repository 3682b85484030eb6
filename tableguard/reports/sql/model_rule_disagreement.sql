SELECT coalesce(array_to_string(words[:2], ' '), '') AS kind, count(*) AS n_statements,
    count(*) FILTER (verdict = 'irreversible' AND words[1] IS DISTINCT FROM 'DROP') AS n_stricter,
    count(*) FILTER (verdict = 'reversible' AND words[1] = 'DROP') AS n_laxer,
    count(*) FILTER (n_irreversible > 0 AND n_irreversible < n_usable) AS n_unstable
FROM (SELECT *, regexp_extract_all(upper(statement), '[^\s]+') AS words FROM model_verdicts)
WHERE verdict IS NOT NULL
GROUP BY 1
