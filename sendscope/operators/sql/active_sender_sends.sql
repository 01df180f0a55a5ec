SELECT send_id, sender_account_id, send_date
FROM email_send_events
WHERE sender_account_id IN (SELECT sender_account_id FROM sender_accounts WHERE is_active)
