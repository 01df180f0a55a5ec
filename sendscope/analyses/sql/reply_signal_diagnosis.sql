-- uses: weekly_rates
SELECT now.cohort_type, now.send_week,
       100 * (now.human_replies * was.sends - was.human_replies * now.sends)
           / nullif(was.human_replies * now.sends, 0) AS hrr_change_pct,
       100 * (now.auto_replies * was.sends - was.auto_replies * now.sends)
           / nullif(was.auto_replies * now.sends, 0) AS auto_change_pct,
       CASE WHEN hrr_change_pct + auto_change_pct IS NULL THEN 'unknown'
            WHEN abs(hrr_change_pct) < 10 THEN 'steady'
            WHEN abs(auto_change_pct) < 10 THEN 'engagement'
            WHEN hrr_change_pct * auto_change_pct > 0 THEN 'structural'
            ELSE 'mixed' END AS label
FROM weekly_rates now
LEFT JOIN weekly_rates was
    ON was.grain = now.grain AND was.cohort_type = now.cohort_type
    AND was.send_week = now.send_week - 7
WHERE now.grain = 'send_week'
