-- uses: enrich_sends
SELECT cohort_type AS cohort_before,
       industry AS industry_before,
       if(lead_source = 'intent_vendor_d', 'intent', cohort_type) AS cohort_after,
       -- The verticals that a review can give.
       if(industry = 'other' AND reviewed_industry IN (
           'tech_it', 'manufacturing', 'healthcare', 'b2c_trades', 'b2b_pro_services',
           'transport_logistics'
       ), reviewed_industry, industry) AS industry_after,
       count(DISTINCT lead_id) AS lead_count,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (opportunity) AS opportunities
FROM enrich_sends
JOIN leads USING (lead_id)
LEFT JOIN industry_reviews USING (industry_raw)
GROUP BY ALL
