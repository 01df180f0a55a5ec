-- uses: sync_sends AS email_send_events, import_leads AS leads, enrich_sends
SELECT sender_esp, recipient_class, lead_source,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (opportunity) AS opportunities,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp
FROM enrich_sends
WHERE cohort_type = 'prospecting' AND send_week BETWEEN DATE '2025-05-26' AND DATE '2025-06-15'
GROUP BY 1, 2, 3
