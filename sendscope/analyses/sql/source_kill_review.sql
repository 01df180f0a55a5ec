-- uses: enrich_sends AS period, cell_yields
SELECT cohort_type, sender_esp, recipient_class, lead_source, sends, opportunities,
       100 * opportunities / sends AS cell_rate_pct,
       100 * source_opps / source_sends AS source_rate_pct,
       100 * cohort_opps / cohort_sends AS cohort_rate_pct,
       CASE WHEN sends < 150 THEN 'too_small'
            WHEN opportunities * cohort_sends >= cohort_opps * sends THEN 'keep'
            ELSE 'drag' END AS verdict
FROM cell_yields
WHERE source_opps * cohort_sends < cohort_opps * source_sends
