SELECT *,
       CASE
           WHEN regexp_matches(ascii_lower, '@gmail\.(com|example)$') THEN 'gmail_personal'
           WHEN regexp_matches(
               ascii_lower, '@(yahoo|aol|hotmail|outlook|icloud|protonmail)\.(com|example)$'
           ) THEN 'personal'
           ELSE coalesce(
               MAP {'google': 'gmail_workspace_business', 'microsoft': 'ms_m365_business'}
                   [recipient_mx_provider],
               'business'
           )
       END AS recipient_class,
       send_date - CAST(isodow(send_date) - 1 AS INTEGER) AS send_week
FROM (
    SELECT *, lower(regexp_replace(recipient_email, '[^[:ascii:]]', '?', 'g')) AS ascii_lower
    FROM email_send_events
)
