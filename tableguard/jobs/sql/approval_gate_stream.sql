SELECT script_id, CASE WHEN approved THEN 'APPROVED' WHEN NOT approved THEN 'REFUSED' ELSE 'TIMED_OUT' END AS outcome,
    coalesce(answered_at, pushed_at + INTERVAL 1440 MINUTE) AS decided_at
FROM change_scripts JOIN script_risk USING (script_id) LEFT JOIN first_answers USING (script_id)
WHERE is_drop
