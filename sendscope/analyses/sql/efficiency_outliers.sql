-- uses: enrich_sends AS period, cell_yields
SELECT cohort_type, sender_esp, recipient_class, lead_source, sends, opportunities,
       opportunities * cohort_sends / (sends * cohort_opps) AS multiple
FROM cell_yields
WHERE sends >= 150 AND opportunities >= 10
  AND opportunities * cohort_sends >= 5 * sends * cohort_opps
