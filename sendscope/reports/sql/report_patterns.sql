-- uses: cell_decay_alerts, reported_sends AS period, cell_yields
SELECT 'decay' AS kind, cohort_type, sender_esp, recipient_class, lead_source, send_week,
       hrr_pct AS observed_pct, baseline AS expected_pct
FROM cell_decay_alerts
WHERE status = 'decay' AND send_week BETWEEN DATE '2025-05-12' AND DATE '2025-06-01'
UNION ALL
SELECT 'standout', cohort_type, sender_esp, recipient_class, lead_source, NULL,
       100 * opportunities / sends, 100 * cohort_opps / cohort_sends
FROM cell_yields
WHERE sends >= 50 AND opportunities >= 2 AND opportunities * cohort_sends >= 5 * sends * cohort_opps
