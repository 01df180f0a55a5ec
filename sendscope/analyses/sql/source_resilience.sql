-- uses: weekly_rates
WITH points AS (
    SELECT cohort_type, lead_source, 100 * human_replies / sends AS y,
           (send_week - DATE '2025-03-10') / 7 AS x
    FROM weekly_rates
    WHERE grain = 'send_week,lead_source' AND x >= 0
), fits AS (
    SELECT cohort_type, lead_source, count(*) AS n, regr_slope(y, x) AS b,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, stddev_samp(y) / nullif(avg(y), 0) AS c
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT cohort_type, lead_source, n AS weeks_with_data,
       if(abs(b) <= 1e-9, 0, b) AS slope,
       if(abs(c) <= 1e-9, 0, c) AS cv,
       CASE WHEN slope < -2 * sqrt(greatest(syy - b * b * sxx, 0) / (n - 2) / sxx) THEN 'degrading'
            WHEN cv > 0.25 THEN 'volatile'
            ELSE 'stable' END AS label
FROM fits
