-- uses: gate_verdicts, summary_sections
SELECT * FROM summary_sections WHERE (SELECT bool_and(passed) FROM gate_verdicts)
UNION ALL BY NAME
SELECT DISTINCT 'blocked' AS section FROM gate_verdicts WHERE NOT passed
