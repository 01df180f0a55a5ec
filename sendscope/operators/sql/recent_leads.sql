SELECT * FROM leads WHERE created_at >= TIMESTAMP '2025-03-04 00:00:00'
