-- uses: rollup_counts
WITH winners AS (
    SELECT grain AS dimension, cohort_type,
           coalesce(sender_esp, recipient_class, industry) AS winner
    FROM rollup_counts
    WHERE winner IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY grain, cohort_type ORDER BY human_replies / sends DESC, winner
    ) = 1
)
SELECT dimension,
       max(winner) FILTER (cohort_type = 'intent') AS intent_winner,
       max(winner) FILTER (cohort_type = 'prospecting') AS prospecting_winner,
       intent_winner <> prospecting_winner AS differs
FROM (VALUES ('sender_esp'), ('recipient_class'), ('industry')) dimensions(dimension)
LEFT JOIN winners USING (dimension)
GROUP BY 1
