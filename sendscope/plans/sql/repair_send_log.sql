-- uses: import_leads
SELECT sends.*,
       count(*) OVER (PARTITION BY send_id) AS stored_copies,
       CASE is_new WHEN false THEN 'known' WHEN true THEN 'recovered' ELSE 'missing' END
           AS lead_state,
       coalesce(sender_account_id IN (SELECT sender_account_id FROM sender_accounts), false)
           AS sender_known
FROM email_send_events sends
LEFT JOIN import_leads USING (lead_id)
QUALIFY row_number() OVER (
    PARTITION BY send_id
    ORDER BY send_status IS DISTINCT FROM 'sent',
             (has_human_reply IS TRUE)::INT + (has_auto_reply IS TRUE)::INT
                 + (has_opportunity IS TRUE)::INT + (is_bounced IS TRUE)::INT DESC,
             lead_id, campaign_id, sender_account_id, recipient_email, recipient_mx_provider,
             send_date, send_status, has_human_reply, has_auto_reply, has_opportunity, is_bounced,
             is_warmup, is_internal_test, copy_variant
) = 1
