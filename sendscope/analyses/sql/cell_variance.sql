-- uses: weekly_rates
SELECT * EXCLUDE (mean, sigma),
       round(mean / 10) / 1e3 AS mean_hrr,
       round(sigma) / 1e4 AS sigma_hrr,
       round((mean - 2 * sigma) / 10) / 1e3 + 0 AS decay_threshold_lower,
       round((mean + 2 * sigma) / 10) / 1e3 AS spike_threshold_upper
FROM (
    SELECT min_sends, cohort_type, sender_esp, recipient_class, lead_source,
           count(*) AS weeks_with_data, sum(units) / count(*) AS mean, stddev_samp(units) AS sigma
    FROM weekly_rates
    JOIN (VALUES (5000), (20)) minimums(min_sends) ON sends >= min_sends
    WHERE grain = 'send_week,sender_esp,recipient_class,lead_source'
      AND send_week >= DATE '2025-03-10'
    GROUP BY ALL
)
WHERE weeks_with_data >= 6
