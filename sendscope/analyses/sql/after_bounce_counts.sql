-- uses: sends_to_mailboxes
SELECT cohort_type, lead_source, send_week,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (auto_reply) AS auto_replies,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (bounced) AS bounces
FROM sends_to_mailboxes later
WHERE EXISTS (
    SELECT 1 FROM sends_to_mailboxes earlier
    WHERE earlier.mailbox = later.mailbox AND earlier.bounced
      AND earlier.send_date < later.send_date
)
GROUP BY ALL
