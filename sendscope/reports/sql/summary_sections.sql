-- uses: cube_counts
SELECT *,
       round(1e5 * human_replies / sends) / 1e3 AS hrr_pct,
       round(1e6 * opportunities / sends) / 1e4 AS opp_rate_pct,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp
FROM (
    SELECT CASE grouping(cohort_type, send_week)
               WHEN 0 THEN 'weekly_trend' WHEN 1 THEN 'cohort_split' ELSE 'snapshot'
           END AS section,
           cohort_type, send_week,
           sum(sends)::BIGINT AS sends, sum(human_replies)::BIGINT AS human_replies,
           sum(opportunities)::BIGINT AS opportunities, sum(bounces)::BIGINT AS bounces
    FROM cube_counts
    GROUP BY ROLLUP (cohort_type, send_week)
)
