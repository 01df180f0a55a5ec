-- uses: sends_to_mailboxes
SELECT cohort_type, earlier_weeks::INTEGER AS earlier_weeks,
       count(*) AS sends,
       count(*) FILTER (human_reply) AS human_replies,
       count(*) FILTER (auto_reply) AS auto_replies,
       count(*) FILTER (opportunity) AS opportunities,
       count(*) FILTER (bounced) AS bounces
FROM (
    SELECT *, count(DISTINCT send_week) OVER (PARTITION BY mailbox ORDER BY send_week) - 1
        AS earlier_weeks
    FROM sends_to_mailboxes
)
GROUP BY ALL
