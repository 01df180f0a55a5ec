-- uses: sends_of_report_window AS email_send_events, gated_summary
SELECT * FROM gated_summary
