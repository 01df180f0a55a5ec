SELECT DISTINCT 'CHECK 5: Duplicate send_ids' AS check_name, send_id,
       count(*) OVER (PARTITION BY send_id) AS duplicate_count
FROM email_send_events
WHERE NOT (is_warmup OR is_internal_test)
QUALIFY duplicate_count >= 2
