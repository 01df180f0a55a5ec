-- uses: sends_of_report_window AS email_send_events, summary_sections
SELECT * EXCLUDE (section, cohort_type, send_week) FROM summary_sections WHERE section = 'snapshot'
