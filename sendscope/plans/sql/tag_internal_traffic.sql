WITH entries AS (
    SELECT entry_kind, lower(trim(entry_text, ' ')) AS entry FROM internal_recipients
    WHERE entry <> ''
), matched AS (
    SELECT *, EXISTS (
        SELECT 1 FROM entries
        WHERE entry = CASE entry_kind
            WHEN 'address' THEN address
            WHEN 'domain' THEN regexp_extract(address, '@([^@]*)$', 1)
        END
    ) AS on_list
    FROM (SELECT *, lower(trim(recipient_email, ' ')) AS address FROM email_send_events)
)
SELECT send_id, recipient_email, on_list, on_list OR is_internal_test AS is_internal_test
FROM matched
