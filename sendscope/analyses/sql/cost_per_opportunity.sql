-- uses: enrich_sends
SELECT cohort_type, lead_source, sender_esp,
       count(*) AS sends,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (cost_per_send IS NULL OR cost_per_lead IS NULL) AS unpriced_sends,
       sum(coalesce(cost_per_send, 0))::DOUBLE AS sending_cost,
       sum(coalesce(cost_per_lead, 0)::DOUBLE / lead_rows) AS lead_cost,
       (sending_cost + lead_cost) / nullif(opportunities, 0) AS cost_per_opp
FROM (SELECT *, count(*) OVER (PARTITION BY lead_id) AS lead_rows FROM enrich_sends)
LEFT JOIN send_costs USING (sender_esp)
LEFT JOIN lead_costs ON lead_source = lead_source_raw
GROUP BY 1, 2, 3
