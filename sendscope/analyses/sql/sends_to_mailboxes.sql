-- uses: enrich_sends
SELECT *, lower(trim(recipient_email, ' ')) AS mailbox
FROM enrich_sends
WHERE mailbox <> '' AND send_date IS NOT NULL
