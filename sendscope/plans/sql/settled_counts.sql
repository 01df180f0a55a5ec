-- uses: counted_sends, classify_leads
SELECT send_week, cohort_type, sender_esp, recipient_class, lead_source, industry,
       count(*) AS volume_sends,
       count(*) FILTER (settled) AS sends,
       count(*) FILTER (settled AND human_reply) AS human_replies,
       count(*) FILTER (settled AND auto_reply) AS auto_replies,
       count(*) FILTER (settled AND opportunity) AS opportunities,
       count(*) FILTER (settled AND bounced) AS bounces
FROM (SELECT *, send_date <= DATE '2025-05-26' AS settled FROM counted_sends)
JOIN classify_leads USING (lead_id)
JOIN sender_accounts USING (sender_account_id)
WHERE is_active AND send_week >= DATE '2025-01-01' AND send_week + 6 <= DATE '2025-06-01'
GROUP BY ALL
