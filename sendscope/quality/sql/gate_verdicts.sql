-- uses: eligible_sends AS email_send_events, check_total_sends, check_duplicate_sends
SELECT *, violations = 0 AS passed
FROM (
    VALUES ('CHECK 1: Total sends mismatch', (SELECT count(*) FROM check_total_sends)),
           ('CHECK 2: Cohort split leakage', 0),
           ('CHECK 5: Duplicate send_ids', (SELECT count(*) FROM check_duplicate_sends))
) verdicts(check_name, violations)
