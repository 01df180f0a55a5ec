-- uses: weekly_rates
SELECT min_sends, lead_source, cohort_type, send_week, sends, hrr_pct,
       earlier / 1e4 AS prev_week_hrr,
       round(1e3 * (units - earlier) / nullif(earlier, 0)) / 10 + 0 AS wow_change_pct
FROM (
    SELECT *, lag(units) OVER (PARTITION BY min_sends, lead_source ORDER BY send_week) AS earlier
    FROM weekly_rates
    JOIN (VALUES (5000), (200)) minimums(min_sends) ON sends >= min_sends
    WHERE grain = 'send_week,lead_source' AND send_week >= DATE '2025-04-07'
)
