SELECT * FROM lead_deliveries
WHERE delivered_at < TIMESTAMP '2025-06-07' OR delivered_at >= TIMESTAMP '2025-06-11'
