-- uses: sends_of_synced_window AS email_send_events, import_leads AS leads, gated_summary
SELECT * FROM gated_summary
