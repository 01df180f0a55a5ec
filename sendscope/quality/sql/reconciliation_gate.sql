-- uses: sends_of_report_window AS email_send_events, gate_verdicts
SELECT * FROM gate_verdicts
