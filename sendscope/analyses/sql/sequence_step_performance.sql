-- uses: enrich_sends
SELECT cohort_type, step,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (opportunity) AS opportunities,
       round(1e6 * human_replies / sends) / 1e4 AS hrr_pct,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY lead_id, campaign_id ORDER BY send_date NULLS LAST, send_id
    ) AS step
    FROM enrich_sends
)
GROUP BY 1, 2
