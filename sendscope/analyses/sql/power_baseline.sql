-- uses: enrich_sends
SELECT cohort_type, sender_esp, n AS total_sends_8_weeks, k AS total_replies,
       round(1e6 * k / n) / 1e4 AS baseline_hrr_pct,
       round(1e7 * sqrt(k / n * (1 - k / n) / n)) / 1e5 AS std_error_of_rate
FROM (
    SELECT cohort_type, sender_esp, count(*) AS n, count(*) FILTER (human_reply) AS k
    FROM enrich_sends
    WHERE send_week >= DATE '2025-04-07'
    GROUP BY ALL
)
