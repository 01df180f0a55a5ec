-- uses: latest_versions
SELECT *, 'kept' AS origin FROM email_send_events ANTI JOIN latest_versions USING (send_id)
UNION ALL BY NAME
SELECT * EXCLUDE (feed_row_id, batch_id, synced_at),
       if(send_id IN (SELECT send_id FROM email_send_events), 'updated', 'inserted') AS origin
FROM latest_versions
