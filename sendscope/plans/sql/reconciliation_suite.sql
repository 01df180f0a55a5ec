-- uses: all_violations
SELECT check_no, check_name, count(detail) AS violations, violations = 0 AS passed
FROM (
    -- The names of the ten standard checks.
    VALUES (1, 'CHECK 1: Total sends mismatch'),
           (2, 'CHECK 2: Cohort split leakage'),
           (3, 'CHECK 3: Unclassified cohort'),
           (4, 'CHECK 4: Unclassified recipient class'),
           (5, 'CHECK 5: Duplicate send_ids'),
           (6, 'CHECK 6: Missing dates'),
           (7, 'CHECK 7: Warmup/internal leaking into cube'),
           (8, 'CHECK 8: Rate out of bounds'),
           (9, 'CHECK 9: Too many leads in industry "other"'),
           (10, 'CHECK 10: Unmapped lead source')
) checks(check_no, check_name)
LEFT JOIN all_violations USING (check_name)
GROUP BY 1, 2
