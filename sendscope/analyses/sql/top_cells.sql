-- uses: enrich_sends
WITH cells AS (
    SELECT cohort_type, sender_esp, recipient_class, lead_source,
           count(*) AS sends,
           count(*) FILTER (opportunity) AS opps,
           round(sends / nullif(opps, 0))::BIGINT AS emails_per_opp,
           round(1e6 * opps / sends) / 1e4 AS opp_rate_pct
    FROM enrich_sends
    WHERE year(send_week) >= 2025
    GROUP BY 1, 2, 3, 4
)
SELECT min_sends, cells.*
FROM cells
JOIN (VALUES (50000, 10), (150, 2)) minimums(min_sends, min_opps)
    ON sends >= min_sends AND opps >= min_opps
QUALIFY row_number() OVER (
    PARTITION BY min_sends
    ORDER BY emails_per_opp, cohort_type, sender_esp, recipient_class, lead_source
) <= 20
