-- uses: counted_sends, classify_leads
SELECT send_week, cohort_type, sender_esp, recipient_class, lead_source, industry, copy_variant,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (auto_reply) AS auto_replies,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (bounced) AS bounces
FROM counted_sends
JOIN classify_leads USING (lead_id)
JOIN sender_accounts USING (sender_account_id)
GROUP BY ALL
