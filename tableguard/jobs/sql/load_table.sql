SELECT line_id, emp_id, emp_name, department, salary, TIMESTAMP '2025-01-01' AS created_date FROM accepted_lines
