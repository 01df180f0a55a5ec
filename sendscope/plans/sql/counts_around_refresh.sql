-- uses: cube_counts AS original, counts_after_import AS imported
-- uses: sync_sends AS email_send_events, counts_after_import AS synced
SELECT 'leads' AS cause, -1 AS weight, * FROM original
UNION ALL SELECT 'leads', 1, * FROM imported
UNION ALL SELECT 'sends', -1, * FROM imported
UNION ALL SELECT 'sends', 1, * FROM synced
