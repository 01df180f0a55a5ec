SELECT strftime(send_date, '%Y-%m') AS send_month,
       count(*) AS row_count,
       count(DISTINCT send_id) AS distinct_send_ids,
       count(*) FILTER (send_status = 'sent' AND NOT is_warmup AND NOT is_internal_test)
           AS eligible_rows,
       min(send_date) AS first_date,
       max(send_date) AS last_date
FROM email_send_events
GROUP BY ALL
