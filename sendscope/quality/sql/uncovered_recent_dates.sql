-- uses: eligible_sends AS email_send_events, dates_without_week
SELECT 'CHECK 6: Missing dates' AS check_name, missing_date
FROM dates_without_week
WHERE missing_date >= DATE '2025-05-03'
