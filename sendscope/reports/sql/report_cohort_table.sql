-- uses: report_cohort_split
SELECT cohort_type AS cohort,
       format('{:,}', sends) AS sends,
       printf('%.3f%%', hrr_pct) AS hrr,
       printf('%.4f%%', opp_rate_pct) AS opp_rate,
       coalesce(format('{:,}', emails_per_opp), '—') AS emails_per_opp
FROM report_cohort_split
