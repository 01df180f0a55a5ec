-- uses: classify_sends
SELECT send_id, send_date, send_week
FROM classify_sends
WHERE send_week >= DATE '2025-01-01' AND send_week + 6 <= DATE '2025-05-31'
