SELECT * FROM email_send_events
