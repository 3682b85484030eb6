SELECT script_id, n_ddl, n_irreversible,
    CASE WHEN d.decision IN ('RESTORE', 'SKIP') THEN d.decision WHEN is_cleared THEN 'EXECUTE' ELSE 'BLOCKED'
    END AS decision,
    CASE WHEN d.decision IN ('RESTORE', 'SKIP') OR NOT is_cleared THEN [] ELSE coalesce(at_risk, [])
    END AS snapshot_tables,
    rollback_sql
FROM (
    SELECT script_id, decision, count(seq) AS n_ddl,
        count(*) FILTER (coalesce(verdict, classification) = 'irreversible') AS n_irreversible,
        approval = 'APPROVED' OR bool_and(coalesce(verdict, classification) = 'reversible') AS is_cleared
    FROM release_decision LEFT JOIN detect_ddl USING (script_id) LEFT JOIN model_verdicts USING (statement)
    GROUP BY script_id, decision, approval) d
JOIN rollback_script USING (script_id)
LEFT JOIN (SELECT script_id, list(table_name ORDER BY seq) AS at_risk FROM snapshot_plan GROUP BY 1) USING (script_id)
