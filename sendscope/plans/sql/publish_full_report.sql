-- uses: reconciliation_gate, report_snapshot, report_cohort_split, report_weekly_trend
-- uses: report_display_tables, report_sender_performance, report_source_breakdown
-- uses: report_best_combinations, report_recipient_behavior, report_industry_hierarchy
-- uses: report_patterns, report_recommendations, settled_rates
SELECT *
FROM (
    VALUES ('snapshot', (SELECT count(*) FROM report_snapshot)),
           ('cohort_split', (SELECT count(*) FROM report_cohort_split)),
           ('weekly_trend', (SELECT count(*) FROM report_weekly_trend)),
           ('display_tables', (SELECT count(*) FROM report_display_tables)),
           ('sender_performance', (SELECT count(*) FROM report_sender_performance)),
           ('source_breakdown', (SELECT count(*) FROM report_source_breakdown)),
           ('best_combinations', (SELECT count(*) FROM report_best_combinations)),
           ('recipient_behavior', (SELECT count(*) FROM report_recipient_behavior)),
           ('industry_hierarchy', (SELECT count(*) FROM report_industry_hierarchy)),
           ('patterns', (SELECT count(*) FROM report_patterns)),
           ('recommendations', (SELECT count(*) FROM report_recommendations)),
           ('settled_rates', (SELECT count(*) FROM settled_rates
                              WHERE send_week BETWEEN DATE '2025-05-12' AND DATE '2025-06-01')),
           ('blocked', 0)
) sections(section, row_count)
WHERE (section <> 'blocked') = (SELECT bool_and(passed) FROM reconciliation_gate)
