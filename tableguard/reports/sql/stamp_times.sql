SELECT DISTINCT stamp, try_strptime(stamp, '%Y%m%d_%H%M%S') AS taken_at
FROM snapshot_records
WHERE regexp_full_match(stamp, '\d{8}_\d{6}')
