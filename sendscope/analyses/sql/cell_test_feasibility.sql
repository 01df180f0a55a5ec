-- uses: weekly_rates
WITH weeks AS (
    SELECT *, sum(human_replies) OVER cell / sum(sends) OVER cell AS p
    FROM weekly_rates
    WHERE grain = 'send_week,sender_esp,recipient_class,lead_source'
      AND send_week >= DATE '2025-03-10'
    WINDOW cell AS (PARTITION BY sender_esp, recipient_class, lead_source)
), cells AS (
    SELECT cohort_type, sender_esp, recipient_class, lead_source, p, 1.2 * p AS q, 1.1 * p AS m,
           count(*) AS weeks_with_data,
           sum(sends)::BIGINT AS sends,
           sum(human_replies)::BIGINT AS human_replies,
           sum((human_replies - sends * p) ** 2 / nullif(sends * p * (1 - p), 0)) / (count(*) - 1)
               AS dispersion
    FROM weeks
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT * EXCLUDE (p, q, m),
       CASE WHEN p > 0 AND 6 * human_replies <= 5 * sends THEN ceil(
           greatest(dispersion, 1) / (q - p) ** 2
           * (1.959963984540054 * sqrt(2 * m * (1 - m))
              + 0.8416212335729143 * sqrt(p * (1 - p) + q * (1 - q))) ** 2
       )::BIGINT END AS n_per_arm,
       (2 * n_per_arm * weeks_with_data + sends - 1) // sends AS weeks_needed
FROM cells
