-- uses: cube_counts
SELECT sum(sends)::BIGINT AS sends,
       sum(human_replies)::BIGINT AS human_replies,
       sum(auto_replies)::BIGINT AS auto_replies,
       sum(opportunities)::BIGINT AS opportunities,
       sum(bounces)::BIGINT AS bounces
FROM cube_counts
