-- uses: enrich_sends
SELECT sender_esp, recipient_class, lead_source,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (opportunity) AS opportunities,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp
FROM enrich_sends
WHERE cohort_type = 'intent' AND send_week = DATE '2025-05-26'
GROUP BY 1, 2, 3
