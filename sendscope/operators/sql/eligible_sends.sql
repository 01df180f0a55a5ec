SELECT *
FROM email_send_events
WHERE send_status = 'sent' AND NOT is_warmup AND NOT is_internal_test
