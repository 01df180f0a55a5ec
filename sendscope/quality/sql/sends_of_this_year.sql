SELECT * FROM email_send_events WHERE send_date BETWEEN DATE '2025-01-06' AND DATE '2026-01-04'
