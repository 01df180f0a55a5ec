-- uses: classify_sends, enrich_sends
SELECT DISTINCT send_date AS missing_date
FROM classify_sends
ANTI JOIN enrich_sends USING (send_week)
WHERE send_date IS NOT NULL
