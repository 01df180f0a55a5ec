-- uses: build_cube, refresh_stored_cube
SELECT cohort_type, send_week,
       sum(if(merged, 0, sends))::BIGINT AS sends_before,
       sum(if(merged, sends, 0))::BIGINT AS sends_after,
       sum(if(merged, 0, human_replies))::BIGINT AS replies_before,
       sum(if(merged, human_replies, 0))::BIGINT AS replies_after,
       sum(if(merged, 0, opportunities))::BIGINT AS opps_before,
       sum(if(merged, opportunities, 0))::BIGINT AS opps_after
FROM (SELECT *, false AS merged FROM build_cube UNION ALL SELECT *, true FROM refresh_stored_cube)
GROUP BY 1, 2
HAVING (sends_before, replies_before, opps_before) <> (sends_after, replies_after, opps_after)
