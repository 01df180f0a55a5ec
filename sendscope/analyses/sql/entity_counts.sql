-- uses: enrich_sends
SELECT if(grouping(lead_id) = 0, 'lead', 'campaign') AS grain,
       cohort_type,
       coalesce(campaign_id, lead_id) AS entity_id,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (auto_reply) AS auto_replies,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (bounced) AS bounces
FROM enrich_sends
GROUP BY cohort_type, GROUPING SETS (campaign_id, lead_id)
