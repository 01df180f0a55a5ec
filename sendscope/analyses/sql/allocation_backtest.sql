-- uses: cube_counts
WITH units AS (
    SELECT grain, cohort_type, send_week,
           if(grain = 'cell', [lead_source, sender_esp, recipient_class], [lead_source]) AS unit,
           sum(sends) AS sends, sum(opportunities) AS opportunities
    FROM (SELECT *, unnest(['source', 'cell']) AS grain FROM cube_counts)
    WHERE send_week <= DATE '2025-05-19'
    GROUP BY ALL
), rated AS (
    SELECT now.*,
           if(sum(past.sends) FILTER (past.unit IS NOT DISTINCT FROM now.unit) >= 150,
              sum(past.opportunities) FILTER (past.unit IS NOT DISTINCT FROM now.unit)
                  / sum(past.sends) FILTER (past.unit IS NOT DISTINCT FROM now.unit),
              sum(past.opportunities) / sum(past.sends)) AS past_rate
    FROM units now
    JOIN units past USING (grain, cohort_type)
    WHERE now.send_week - past.send_week BETWEEN 14 AND 63
    GROUP BY ALL
), picked AS (
    SELECT *, sum(sends) OVER (PARTITION BY grain, cohort_type, send_week, past_rate) AS tied,
           sum(sends) OVER decision / 5 + tied
               - sum(sends) OVER (decision ORDER BY past_rate DESC) AS room
    FROM rated
    WINDOW decision AS (PARTITION BY grain, cohort_type, send_week)
)
SELECT grain, cohort_type, send_week,
       sum(sends)::BIGINT AS sends,
       sum(opportunities)::BIGINT AS opportunities,
       sum(opportunities * least(1, greatest(0, room / tied))) AS picked_opps,
       5 * picked_opps / nullif(sum(opportunities), 0) AS lift
FROM picked
GROUP BY grain, cohort_type, send_week
