-- uses: enrich_sends
SELECT 'CHECK 9: Too many leads in industry "other"' AS check_name,
       count(*) FILTER (industry = 'other') AS other_sends,
       count(*) AS total_sends,
       round(1e3 * other_sends / nullif(total_sends, 0)) / 10 AS other_pct
FROM enrich_sends
HAVING 10 * other_sends > 3 * total_sends
