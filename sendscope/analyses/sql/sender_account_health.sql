-- uses: counted_sends
WITH rated AS (
    SELECT *, avg(bounced::INTEGER) OVER (PARTITION BY sender_esp, send_week) AS bounce_rate
    FROM counted_sends
    JOIN sender_accounts USING (sender_account_id)
), accounts AS (
    SELECT sender_esp, sender_account_id, count(*) AS sends, count(*) FILTER (bounced) AS bounces,
           sum(bounce_rate) AS expected_bounces
    FROM rated
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (k, q),
           sum(exp(lgamma(sends + 1) - lgamma(k + 1) - lgamma(sends - k + 1)
                   + k * ln(q + 1e-300) + (sends - k) * ln(1 - q + 1e-300))) AS bounce_p
    FROM (
        SELECT *, unnest(range(bounces, sends + 1)) AS k, expected_bounces / sends AS q
        FROM accounts
    )
    GROUP BY ALL
)
SELECT *, bounces >= 3 AND bounce_p * count(*) OVER () < 0.05 AS at_risk
FROM judged
