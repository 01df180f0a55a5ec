-- uses: sends_around_runs AS email_send_events, counted_sends
-- uses: import_leads AS leads, classify_leads
SELECT run AS synced_at, send_week, cohort_type, sender_esp, recipient_class, lead_source, industry,
       weight, 1 AS sends, human_reply::INT AS human_replies, auto_reply::INT AS auto_replies,
       opportunity::INT AS opportunities, bounced::INT AS bounces
FROM counted_sends
JOIN classify_leads USING (lead_id)
JOIN sender_accounts USING (sender_account_id)
