SELECT DISTINCT * FROM audit_log WHERE action = 'EXECUTE'
