-- Each cell of the enriched sends called `period`, with its source's and its cohort's totals.
SELECT *,
       sum(sends) OVER source AS source_sends,
       sum(opportunities) OVER source AS source_opps,
       sum(sends) OVER cohort AS cohort_sends,
       sum(opportunities) OVER cohort AS cohort_opps
FROM (
    SELECT cohort_type, sender_esp, recipient_class, lead_source,
           count(*) AS sends, count(*) FILTER (opportunity) AS opportunities
    FROM period
    GROUP BY ALL
)
WINDOW source AS (PARTITION BY lead_source), cohort AS (PARTITION BY cohort_type)
