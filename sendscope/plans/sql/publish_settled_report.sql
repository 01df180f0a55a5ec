-- uses: reconciliation_gate, settled_counts
WITH sums AS (
    SELECT CASE grouping(sender_esp, lead_source, send_week)
               WHEN 7 THEN 'cohort_split' WHEN 6 THEN 'weekly_trend' WHEN 5 THEN 'source_breakdown'
               WHEN 3 THEN 'sender_performance' ELSE 'decay'
           END AS section,
           cohort_type, sender_esp, recipient_class, lead_source, send_week, in_window,
           sum(volume_sends)::BIGINT AS volume_sends, sum(sends)::BIGINT AS sends,
           sum(human_replies)::BIGINT AS human_replies, sum(opportunities)::BIGINT AS opportunities
    FROM (SELECT *, send_week >= DATE '2025-05-12' AS in_window FROM settled_counts)
    GROUP BY cohort_type, in_window, GROUPING SETS (
        (), (send_week), (sender_esp), (lead_source),
        (sender_esp, recipient_class, lead_source, send_week)
    )
), histories AS (
    SELECT *, count(*) OVER past AS n, sum(units) OVER past AS s, sum(units * units) OVER past AS q
    FROM (
        SELECT *, round(1e6 * human_replies / sends)::HUGEINT AS units
        FROM sums WHERE section = 'decay' AND sends >= 20
    )
    WINDOW past AS (
        PARTITION BY sender_esp, recipient_class, lead_source ORDER BY send_week
        RANGE BETWEEN INTERVAL 84 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
), reported AS (
    SELECT * FROM sums WHERE section <> 'decay'
    UNION ALL
    SELECT * EXCLUDE (units, n, s, q) FROM histories
    WHERE n >= 6 AND n * units < s
      AND (n * units - s) * (n * units - s) * (n - 1) > 4 * n * (n * q - s * s)
)
SELECT * EXCLUDE (in_window),
       round(1e5 * human_replies / nullif(sends, 0)) / 1e3 AS hrr_pct,
       round(1e6 * opportunities / nullif(sends, 0)) / 1e4 AS opp_rate_pct,
       round(sends / nullif(opportunities, 0))::BIGINT AS emails_per_opp,
       CASE WHEN sends > 0 AND section IN ('sender_performance', 'source_breakdown')
       THEN rank() OVER (
           PARTITION BY section, cohort_type ORDER BY opportunities / nullif(sends, 0) DESC
       )::INTEGER END AS rank_in_cohort,
       DATE '2025-05-26' AS rates_through
FROM reported
WHERE in_window AND (SELECT bool_and(passed) FROM reconciliation_gate)
UNION ALL BY NAME
SELECT DISTINCT 'blocked' AS section FROM reconciliation_gate WHERE NOT passed
