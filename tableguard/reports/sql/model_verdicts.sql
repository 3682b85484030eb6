SELECT statement, count(*) AS n_replies, count(label) AS n_usable,
    count(*) FILTER (label = 'irreversible') AS n_irreversible,
    first(label ORDER BY asked_at DESC, reply_id DESC) FILTER (label IS NOT NULL) AS verdict
FROM (
    SELECT *, lower(regexp_replace(try(reply_text::JSON ->> '$.classification'), '^\s+|\s+$', '', 'g')) AS claimed,
        CASE WHEN claimed IN ('reversible', 'irreversible') THEN claimed END AS label
    FROM model_replies)
GROUP BY statement
