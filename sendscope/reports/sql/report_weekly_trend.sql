-- uses: sends_of_report_window AS email_send_events, summary_sections
SELECT * EXCLUDE (section) FROM summary_sections WHERE section = 'weekly_trend'
