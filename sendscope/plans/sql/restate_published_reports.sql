-- uses: backfill_weekly_reports, backfill_after_merge, build_cube, refresh_stored_cube
WITH moved AS (
    SELECT send_week
    FROM (SELECT *, 1 AS side FROM build_cube UNION ALL SELECT *, -1 FROM refresh_stored_cube)
    GROUP BY send_week, cohort_type
    HAVING sum(side * sends) <> 0 OR sum(side * human_replies) <> 0
        OR sum(side * opportunities) <> 0 OR sum(side * bounces) <> 0
)
SELECT send_week,
       CASE WHEN a.published AND b.published
                THEN if(send_week IN (FROM moved), 'restated', 'unchanged')
            WHEN a.published THEN 'withdrawn'
            WHEN b.published THEN 'released'
            ELSE 'held' END AS action,
       if(a.published, a.cube_sends, NULL) AS sends_before,
       if(b.published, b.cube_sends, NULL) AS sends_after,
       a.human_replies AS replies_before, b.human_replies AS replies_after,
       a.opportunities AS opps_before, b.opportunities AS opps_after
FROM backfill_weekly_reports a
FULL JOIN backfill_after_merge b USING (send_week)
