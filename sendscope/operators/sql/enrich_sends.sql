-- uses: counted_sends, classify_leads
SELECT send_id, lead_id, campaign_id, recipient_email, send_date,
       send_week, cohort_type, sender_esp, recipient_class, lead_source, industry,
       human_reply, auto_reply, opportunity, bounced
FROM counted_sends
JOIN classify_leads USING (lead_id)
JOIN sender_accounts USING (sender_account_id)
