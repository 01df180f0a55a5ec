-- uses: enrich_sends AS period, cell_yields
SELECT cohort_type, own.sender_esp, own.recipient_class, own.lead_source,
       own.sends, own.opportunities,
       100 * sum(better.sends) / max(own.cohort_sends) AS cumulative_sends_pct,
       100 * sum(better.opportunities) / nullif(max(own.cohort_opps), 0)
           AS cumulative_opportunities_pct
FROM cell_yields own
JOIN cell_yields better USING (cohort_type)
WHERE better.opportunities * own.sends >= own.opportunities * better.sends
GROUP BY ALL
