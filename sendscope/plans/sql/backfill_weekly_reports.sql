-- uses: counted_sends, enrich_sends
WITH logged AS (
    SELECT send_week, sum(copies)::BIGINT AS source_sends,
           count(*) FILTER (copies > 1) AS repeated_ids
    FROM (SELECT send_week, send_id, count(*) AS copies FROM counted_sends GROUP BY ALL)
    WHERE send_week IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT send_week, count(*) AS sends,
           count(*) FILTER (human_reply) AS replies, count(*) FILTER (opportunity) AS opps
    FROM enrich_sends
    GROUP BY ALL
)
SELECT send_week, source_sends, coalesce(sends, 0) AS cube_sends, repeated_ids,
       source_sends = cube_sends AND repeated_ids = 0 AS published,
       if(published, replies, NULL) AS human_replies,
       if(published, opps, NULL) AS opportunities
FROM logged
LEFT JOIN reported USING (send_week)
