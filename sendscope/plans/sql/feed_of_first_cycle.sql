SELECT * FROM send_sync_feed WHERE synced_at < TIMESTAMP '2025-06-07'
