-- uses: latest_versions, sync_sends
SELECT send_date,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'stored') AS rows_stored
FROM (
    SELECT send_date, 'removed' AS kind
    FROM email_send_events SEMI JOIN latest_versions USING (send_id)
    UNION ALL SELECT send_date, 'added' FROM latest_versions
    UNION ALL SELECT send_date, 'stored' FROM sync_sends
)
GROUP BY send_date
HAVING rows_removed + rows_added > 0
