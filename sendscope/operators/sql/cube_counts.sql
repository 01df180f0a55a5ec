-- uses: enrich_sends
SELECT send_week, cohort_type, sender_esp, recipient_class, lead_source, industry,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (auto_reply) AS auto_replies,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (bounced) AS bounces
FROM enrich_sends
GROUP BY ALL
