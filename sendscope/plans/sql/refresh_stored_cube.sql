-- uses: sync_sends AS email_send_events, import_leads AS leads, build_cube
SELECT * FROM build_cube
