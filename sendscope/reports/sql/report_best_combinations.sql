-- uses: reported_sends AS period, cell_yields
SELECT cohort_type, sender_esp, recipient_class, lead_source, sends, opportunities AS opps,
       round(sends / opportunities)::BIGINT AS emails_per_opp,
       round(1e6 * opportunities / sends) / 1e4 AS opp_rate_pct,
       row_number() OVER (
           PARTITION BY cohort_type
           ORDER BY emails_per_opp, sender_esp, recipient_class, lead_source
       )::INTEGER AS place
FROM cell_yields
WHERE sends >= 50 AND opportunities >= 2
QUALIFY place <= 20
