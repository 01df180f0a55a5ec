-- uses: enrich_sends
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(send_week) = 0, 'send_week', NULL),
           if(grouping(sender_esp) = 0, 'sender_esp', NULL),
           if(grouping(recipient_class) = 0, 'recipient_class', NULL),
           if(grouping(lead_source) = 0, 'lead_source', NULL),
           if(grouping(industry) = 0, 'industry', NULL)
       ), ''), 'cohort') AS grain,
       send_week, cohort_type, sender_esp, recipient_class, lead_source, industry,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (auto_reply) AS auto_replies,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (bounced) AS bounces
FROM enrich_sends
GROUP BY cohort_type, CUBE (send_week, sender_esp, recipient_class, lead_source, industry)
