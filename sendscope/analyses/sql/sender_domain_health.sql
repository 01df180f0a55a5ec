-- uses: dated_and_classed_sends
WITH weekly AS (
    SELECT sender_domain, send_week,
           count(*) FILTER (is_warmup) AS warmup_sends,
           count(*) FILTER (NOT is_warmup AND NOT is_internal_test) AS sends,
           count(*) FILTER (NOT is_warmup AND NOT is_internal_test AND is_bounced) AS bounces,
           round(1e6 * bounces / nullif(sends, 0)) / 1e4 AS bounce_rate_pct
    FROM dated_and_classed_sends
    JOIN sender_accounts USING (sender_account_id)
    WHERE send_status = 'sent' AND send_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT now.*, was.bounce_rate_pct AS prev_week_bounce_pct
FROM weekly now
LEFT JOIN weekly was
    ON was.sender_domain IS NOT DISTINCT FROM now.sender_domain
    AND was.send_week = now.send_week - 7
