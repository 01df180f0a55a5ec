-- uses: sends_of_report_window AS email_send_events, enrich_sends
SELECT * FROM enrich_sends
