-- uses: cube_after_first_cycle, cube_after_two_cycles, refresh_stored_cube
SELECT * EXCLUDE (hrr_pct, auto_rr_pct, opp_rate_pct, bounce_rate_pct, emails_per_opp)
FROM (
    SELECT 1 AS cycle, * FROM cube_after_first_cycle
    UNION ALL SELECT 2, * FROM cube_after_two_cycles
    UNION ALL SELECT 3, * FROM refresh_stored_cube
)
