-- uses: rollup_metrics
SELECT *, round(1e6 * human_replies / sends)::HUGEINT AS units
FROM rollup_metrics
WHERE send_week IS NOT NULL
