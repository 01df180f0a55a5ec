SELECT * FROM email_send_events WHERE send_date BETWEEN DATE '2025-05-12' AND DATE '2025-06-01'
