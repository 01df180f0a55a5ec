-- uses: enrich_sends
WITH rated AS (
    SELECT *, avg(human_reply::INTEGER) OVER peers AS reply_rate,
           avg(bounced::INTEGER) OVER peers AS bounce_rate
    FROM enrich_sends
    JOIN leads USING (lead_id)
    WHERE created_at IS NOT NULL AND send_date <= DATE '2025-05-26'
    WINDOW peers AS (PARTITION BY lead_source, send_week)
), batches AS (
    SELECT cohort_type, lead_source, created_at::DATE AS delivered_on,
           count(*) AS sends,
           count(*) FILTER (human_reply) AS human_replies,
           count(*) FILTER (bounced) AS bounces,
           sum(reply_rate) AS expected_human_replies,
           sum(bounce_rate) AS expected_bounces
    FROM rated
    GROUP BY ALL
), outcomes AS (
    SELECT *, lgamma(sends + 1) - lgamma(k + 1) - lgamma(sends - k + 1) AS ways,
           expected_human_replies / sends AS p, expected_bounces / sends AS q
    FROM (SELECT *, unnest(range(sends + 1)) AS k FROM batches)
), judged AS (
    SELECT * EXCLUDE (k, ways, p, q),
           sum(exp(ways + k * ln(p + 1e-300) + (sends - k) * ln(1 - p + 1e-300)))
               FILTER (k <= human_replies) AS reply_p,
           sum(exp(ways + k * ln(q + 1e-300) + (sends - k) * ln(1 - q + 1e-300)))
               FILTER (k >= bounces) AS bounce_p
    FROM outcomes
    GROUP BY ALL
)
SELECT *, least(reply_p, if(bounces >= 3, bounce_p, 1)) * count(*) OVER () < 0.025 AS suspect
FROM judged
