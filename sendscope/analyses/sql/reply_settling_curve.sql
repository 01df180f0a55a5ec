-- uses: latest_versions
WITH lags AS (
    SELECT send_id,
           unnest(['has_human_reply', 'has_auto_reply', 'has_opportunity', 'is_bounced'])
               AS outcome,
           unnest([seen.has_human_reply AND latest.has_human_reply,
                   seen.has_auto_reply AND latest.has_auto_reply,
                   seen.has_opportunity AND latest.has_opportunity,
                   seen.is_bounced AND latest.is_bounced]) AS holds,
           (seen.synced_at::DATE - latest.send_date)::INTEGER AS days
    FROM send_sync_feed seen
    JOIN latest_versions latest USING (send_id)
    WHERE latest.send_status = 'sent' AND NOT latest.is_warmup AND NOT latest.is_internal_test
      AND latest.send_date >= DATE '2025-06-02'
)
SELECT outcome, lag_days, count(*) AS sends, 100 * max(reached) AS cumulative_pct
FROM (
    SELECT outcome, min(days) AS lag_days,
           cume_dist() OVER (PARTITION BY outcome ORDER BY min(days)) AS reached
    FROM lags
    WHERE holds
    GROUP BY outcome, send_id
)
GROUP BY ALL
