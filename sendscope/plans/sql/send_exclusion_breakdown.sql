-- uses: dated_and_classed_sends
SELECT send_week,
       CASE WHEN send_status IS DISTINCT FROM 'sent' THEN 'not_sent'
            WHEN is_warmup THEN 'warmup'
            WHEN is_internal_test THEN 'internal_test'
            WHEN is_warmup IS NULL OR is_internal_test IS NULL THEN 'null_flag'
            WHEN leads.lead_id IS NULL THEN 'unknown_lead'
            WHEN sender_accounts.sender_account_id IS NULL THEN 'unknown_sender'
            ELSE 'counted' END AS reason,
       count(*) AS row_count
FROM dated_and_classed_sends
LEFT JOIN leads USING (lead_id)
LEFT JOIN sender_accounts USING (sender_account_id)
GROUP BY ALL
