SELECT lower(schema_name) AS schema_name, count(*) AS n_requests, count(*) FILTER (approved) AS n_approved,
    count(*) FILTER (NOT approved) AS n_refused, count(*) FILTER (approved IS NULL) AS n_timed_out,
    list_sort(list(date_sub('second', pushed_at, answered_at)))[(count(approved) + 1) // 2] AS median_wait_seconds,
    max(date_sub('second', pushed_at, answered_at)) AS max_wait_seconds
FROM change_scripts JOIN script_risk USING (script_id) LEFT JOIN first_answers USING (script_id)
WHERE is_drop
GROUP BY 1
