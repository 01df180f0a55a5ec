-- uses: weekly_rates
WITH shares AS (
    SELECT *, 100 * human_replies / sends AS rate,
           sends / sum(sends) OVER (PARTITION BY grain, cohort_type, send_week) AS weight,
           [sender_esp, recipient_class, lead_source] AS cell
    FROM weekly_rates
    WHERE grain IN ('send_week', 'send_week,sender_esp,recipient_class,lead_source')
), moves AS (
    SELECT grain, cohort_type, now.send_week,
           (now.weight + was.weight) / 2 * (now.rate - was.rate) AS points
    FROM shares now
    JOIN shares was USING (grain, cohort_type, cell)
    WHERE was.send_week = now.send_week - 7
)
SELECT cohort_type, send_week,
       sum(points) FILTER (grain = 'send_week') AS change_points,
       coalesce(sum(points) FILTER (grain <> 'send_week'), 0) AS rate_points,
       change_points - rate_points AS mix_points
FROM moves
GROUP BY 1, 2
