-- uses: enrich_sends
SELECT cohort_type, send_week,
       count(*) AS sends,
       count(*) FILTER (settled) AS settled_sends,
       round(1e6 * count(*) FILTER (settled AND human_reply) / nullif(settled_sends, 0)) / 1e4
           AS hrr_pct,
       round(1e8 * count(*) FILTER (settled AND opportunity) / nullif(settled_sends, 0)) / 1e6
           AS opp_rate_pct,
       round(settled_sends / nullif(count(*) FILTER (settled AND opportunity), 0))::BIGINT
           AS emails_per_opp,
       DATE '2025-05-26' AS rates_through,
       (SELECT max(send_date) FROM enrich_sends) AS volume_through
FROM (SELECT *, send_date <= DATE '2025-05-26' AS settled FROM enrich_sends)
GROUP BY 1, 2
