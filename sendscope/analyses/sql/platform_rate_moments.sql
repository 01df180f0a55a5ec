-- uses: weekly_rates
SELECT * EXCLUDE (mean, sigma),
       round(mean / 10) / 1e3 AS mean_hrr,
       round(sigma) / 1e4 AS sigma_hrr,
       round((mean - 2 * sigma) / 10) / 1e3 + 0 AS decay_threshold_lower,
       round((mean + 2 * sigma) / 10) / 1e3 AS spike_threshold_upper
FROM (
    SELECT cohort_type, sender_esp,
           count(*) AS weeks_with_data, sum(units) / count(*) AS mean, stddev_samp(units) AS sigma
    FROM weekly_rates
    WHERE grain = 'send_week,sender_esp'
    GROUP BY ALL
)
