SELECT *
FROM send_sync_feed
WHERE send_id <> ''
QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY synced_at DESC, feed_row_id DESC) = 1
