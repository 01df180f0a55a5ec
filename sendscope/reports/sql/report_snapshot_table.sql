-- uses: report_snapshot
SELECT metric, coalesce(format('{:,}', amount), '—') AS volume, coalesce(shown, '—') AS rate
FROM (
    SELECT unnest(['Sends', 'Human replies', 'Opportunities']) AS metric,
           unnest([sends, human_replies, opportunities]) AS amount,
           unnest([NULL, printf('HRR %.3f%%', hrr_pct), printf('Opp Rate %.4f%%', opp_rate_pct)])
               AS shown
    FROM report_snapshot
)
