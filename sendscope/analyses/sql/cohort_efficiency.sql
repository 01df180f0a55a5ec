-- uses: enrich_sends
SELECT cohort_type,
       count(*) AS total_sends,
       count(*) FILTER (human_reply) AS total_replies,
       count(*) FILTER (opportunity) AS total_opps,
       round(1e5 * total_replies / total_sends) / 1e3 AS hrr_pct,
       round(1e6 * total_opps / total_sends) / 1e4 AS opp_rate_pct,
       round(total_sends / nullif(total_opps, 0))::BIGINT AS emails_per_opp
FROM enrich_sends
WHERE year(send_week) = 2025
GROUP BY 1
