-- uses: weekly_rates
SELECT cohort_type, sender_esp, send_week, sends, hrr_pct,
       earlier / 1e4 AS prev_week_hrr,
       round(1e3 * (units - earlier) / nullif(earlier, 0)) / 10 + 0 AS wow_change_pct
FROM (
    SELECT *, lag(units) OVER (PARTITION BY cohort_type, sender_esp ORDER BY send_week) AS earlier
    FROM weekly_rates
    WHERE grain = 'send_week,sender_esp'
)
