SELECT 'email_send_events' AS table_name,
       unnest(['repeated_key', 'unknown_lead', 'unknown_sender', 'bad_status', 'bad_mx_provider'])
           AS rule,
       count(*) AS row_count,
       count(*) - unnest([
           count(DISTINCT send_id),
           count(*) FILTER (lead_id IN (SELECT lead_id FROM leads)),
           count(*) FILTER (sender_account_id IN (SELECT sender_account_id FROM sender_accounts)),
           count(*) FILTER (send_status IN ('sent', 'failed', 'queued')),
           count(*) FILTER (recipient_mx_provider IN ('google', 'microsoft', 'other'))
       ]) AS violations
FROM email_send_events
UNION ALL
SELECT 'leads', unnest(['repeated_key', 'bad_cohort_flag']), count(*),
       count(*) - unnest([
           count(DISTINCT lead_id), count(*) FILTER (cohort_flag IN ('intent', 'prospecting'))
       ])
FROM leads
UNION ALL
SELECT 'sender_accounts', 'repeated_key', count(*), count(*) - count(DISTINCT sender_account_id)
FROM sender_accounts
