-- uses: enrich_sends AS period, cell_yields
SELECT *, unmailed_leads * class_share * opportunities / sends AS expected_opps
FROM (
    SELECT cohort_type, sender_esp, recipient_class, lead_source, sends, opportunities,
           (SELECT count(*)
            FROM leads ANTI JOIN email_send_events USING (lead_id)
            WHERE lead_source_raw IS NOT DISTINCT FROM lead_source) AS unmailed_leads,
           sum(sends) OVER (PARTITION BY lead_source, recipient_class) / source_sends AS class_share
    FROM cell_yields
)
WHERE sends >= 150 AND opportunities >= 10
