-- The five metrics of whichever relation is called `counts`.
SELECT *,
       round(1e6 * human_replies / nullif(sends, 0)) / 1e4 AS hrr_pct,
       round(1e6 * auto_replies / nullif(sends, 0)) / 1e4 AS auto_rr_pct,
       round(1e8 * opportunities / nullif(sends, 0)) / 1e6 AS opp_rate_pct,
       round(1e6 * bounces / nullif(sends, 0)) / 1e4 AS bounce_rate_pct,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp
FROM counts
