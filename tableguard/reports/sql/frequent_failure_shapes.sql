SELECT coalesce(array_to_string(CASE WHEN w[1] = 'ALTER' THEN w[1:2] || w[4:5] ELSE w[1:2] END, ' '), '') AS shape,
    count(*) AS n_failures, n_total
FROM (
    SELECT regexp_extract_all(upper(statement), '[^\s]+') AS w, count(*) OVER () AS n_total
    FROM audit_log
    WHERE status = 'FAILED')
GROUP BY shape, n_total
HAVING n_failures * 100 >= n_total
