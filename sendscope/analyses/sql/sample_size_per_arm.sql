-- uses: power_baseline
SELECT cohort_type, sender_esp, baseline_hrr_pct,
       CASE WHEN p > 0 AND 6 * total_replies <= 5 * total_sends_8_weeks THEN ceil(
           (1.959963984540054 * sqrt(2 * m * (1 - m))
            + 0.8416212335729143 * sqrt(p * (1 - p) + q * (1 - q))) ** 2 / (q - p) ** 2
       )::BIGINT END AS n_per_arm
FROM (
    SELECT *, total_replies / total_sends_8_weeks AS p, 1.2 * p AS q, (p + q) / 2 AS m
    FROM power_baseline
)
