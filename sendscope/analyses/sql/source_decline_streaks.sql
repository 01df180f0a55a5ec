-- uses: weekly_rates
WITH RECURSIVE kept AS (
    SELECT lead_source, cohort_type, send_week, sends, hrr_pct
    FROM weekly_rates
    WHERE grain = 'send_week,lead_source' AND sends >= 200
), runs AS (
    SELECT *, 0 AS falls FROM kept
    UNION ALL
    SELECT kept.*, falls + 1
    FROM runs
    JOIN kept ON kept.lead_source IS NOT DISTINCT FROM runs.lead_source
        AND kept.send_week = runs.send_week + 7 AND kept.hrr_pct < runs.hrr_pct
)
SELECT * EXCLUDE (falls), max(falls) AS streak, max(falls) >= 2 AS flagged
FROM runs
GROUP BY ALL
