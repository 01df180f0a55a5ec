WITH winners AS (
    SELECT * FROM send_sync_feed
    WHERE send_id <> ''
    QUALIFY row_number() OVER (PARTITION BY send_id, synced_at ORDER BY feed_row_id DESC) = 1
)
SELECT *, synced_at AS run, 1 AS weight FROM winners
UNION ALL BY NAME
SELECT *, lead(synced_at) OVER (PARTITION BY send_id ORDER BY synced_at) AS run, -1 AS weight
FROM winners
QUALIFY run IS NOT NULL
UNION ALL BY NAME
SELECT *, -1 AS weight
FROM email_send_events
JOIN (SELECT send_id, min(synced_at) AS run FROM winners GROUP BY send_id) USING (send_id)
