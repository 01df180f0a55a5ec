-- uses: sync_sends
SELECT * FROM sync_sends WHERE send_date BETWEEN DATE '2025-05-26' AND DATE '2025-06-15'
