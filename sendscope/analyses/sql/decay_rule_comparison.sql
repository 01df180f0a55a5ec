-- uses: judged_cell_weeks
SELECT cohort_type, sender_esp, recipient_class, lead_source,
       count(*) AS weeks_judged,
       count(*) FILTER (status = 'decay' AND 10 * n * units < 7 * s) AS both_rules,
       count(*) FILTER (status = 'decay' AND 10 * n * units >= 7 * s) AS cell_rule_only,
       count(*) FILTER (status <> 'decay' AND 10 * n * units < 7 * s) AS global_rule_only,
       count(*) FILTER (status <> 'decay' AND 10 * n * units >= 7 * s) AS neither_rule
FROM judged_cell_weeks
WHERE status <> 'grace'
GROUP BY ALL
