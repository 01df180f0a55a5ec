-- uses: sync_sends AS email_send_events, import_leads AS leads, backfill_weekly_reports
SELECT * FROM backfill_weekly_reports
