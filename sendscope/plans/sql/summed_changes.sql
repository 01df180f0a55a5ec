SELECT * EXCLUDE (weight, sends, human_replies, auto_replies, opportunities, bounces),
       sum(weight * sends)::BIGINT AS sends_change,
       sum(weight * human_replies)::BIGINT AS human_replies_change,
       sum(weight * auto_replies)::BIGINT AS auto_replies_change,
       sum(weight * opportunities)::BIGINT AS opportunities_change,
       sum(weight * bounces)::BIGINT AS bounces_change
FROM signed_counts
GROUP BY ALL
HAVING [sends_change, human_replies_change, auto_replies_change, opportunities_change,
        bounces_change] <> [0, 0, 0, 0, 0]
