-- uses: report_snapshot_table, report_cohort_table
SELECT 'snapshot' AS section, metric AS row_label,
       unnest(['Volume', 'Portfolio rate']) AS column_label,
       unnest([volume, rate]) AS cell_text
FROM report_snapshot_table
UNION ALL
SELECT 'cohort_split', cohort,
       unnest(['Sends', 'HRR', 'Opp Rate', 'Emails / Opp']),
       unnest([sends, hrr, opp_rate, emails_per_opp])
FROM report_cohort_table
