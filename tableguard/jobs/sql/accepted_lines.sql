SELECT line_id, try_cast(id_text AS BIGINT) AS emp_id, emp_name, department,
    try_cast(salary_text AS DECIMAL(10, 2)) AS salary, received_at
FROM (
    SELECT DISTINCT line_id, received_at, emp_name, department,
        nullif(trim(emp_id, ' '), '') AS id_text, nullif(trim(salary, ' '), '') AS salary_text
    FROM employee_feed)
WHERE (id_text IS NULL OR regexp_full_match(id_text, '[+-]?[0-9]+') AND emp_id IS NOT NULL)
    AND (salary_text IS NULL OR regexp_full_match(salary_text, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(salary) < 100000000)
