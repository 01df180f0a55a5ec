-- uses: counted_sends
WITH sent AS (
    SELECT sender_account_id, send_date, send_week, count(*) AS n
    FROM counted_sends WHERE send_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT send_week, send_week + unnest([0, 1, 2, 3, 4, 5, 6]) AS send_date
    FROM (SELECT DISTINCT send_week FROM sent)
), booked AS (
    SELECT sender_esp, a.sender_account_id, send_week, send_date,
           coalesce(sum(daily_sends), 0) AS allowed
    FROM calendar CROSS JOIN sender_accounts a
    LEFT JOIN sending_quotas q ON q.sender_account_id = a.sender_account_id
        AND send_date BETWEEN coalesce(valid_from, send_date) AND coalesce(valid_to, send_date)
    GROUP BY ALL
)
SELECT sender_esp, send_week, sum(allowed)::BIGINT AS capacity, sum(n)::BIGINT AS sends,
       sum(greatest(n - allowed, 0))::BIGINT AS excess_sends,
       count(*) FILTER (n > allowed) AS overrun_days,
       round(1e3 * sum(n) / nullif(sum(allowed), 0)) / 10 AS used_pct
FROM booked
LEFT JOIN sent USING (sender_account_id, send_week, send_date)
GROUP BY ALL
HAVING sum(n) > 0
