-- uses: sends_of_this_year AS email_send_events, check_total_sends
SELECT * FROM check_total_sends
