-- uses: enrich_sends
SELECT * FROM enrich_sends WHERE send_week >= DATE '2025-05-05'
