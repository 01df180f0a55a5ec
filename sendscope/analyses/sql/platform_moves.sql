-- Each platform against its cohort's best, over the enriched sends called `period`.
WITH platforms AS (
    SELECT cohort_type, sender_esp, count(*) AS n, count(*) FILTER (opportunity) / count(*) AS p
    FROM period
    WHERE sender_esp IS NOT NULL
    GROUP BY ALL
), best AS (
    SELECT cohort_type, sender_esp AS to_esp, n AS m, p AS q
    FROM platforms
    QUALIFY row_number() OVER (PARTITION BY cohort_type ORDER BY p DESC, sender_esp) = 1
)
SELECT cohort_type, sender_esp AS from_esp, to_esp, n AS sends,
       n * (q - p) AS extra_opps,
       extra_opps - 1.96 * n * sqrt(p * (1 - p) / n + q * (1 - q) / m) AS impact_low,
       extra_opps + 1.96 * n * sqrt(p * (1 - p) / n + q * (1 - q) / m) AS impact_high
FROM platforms
JOIN best USING (cohort_type)
WHERE sender_esp <> to_esp
