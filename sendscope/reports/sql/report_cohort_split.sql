-- uses: sends_of_report_window AS email_send_events, summary_sections
SELECT * EXCLUDE (section, send_week) FROM summary_sections WHERE section = 'cohort_split'
