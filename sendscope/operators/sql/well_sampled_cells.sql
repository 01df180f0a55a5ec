-- uses: rollup_metrics
SELECT * EXCLUDE (grain, send_week, industry)
FROM rollup_metrics
WHERE grain = 'sender_esp,recipient_class,lead_source' AND sends >= 150 AND opportunities >= 2
