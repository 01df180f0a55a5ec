-- uses: enrich_sends, eligible_sends
SELECT 'CHECK 1: Total sends mismatch' AS check_name, *, source_sends - cube_sends AS difference
FROM (
    SELECT (SELECT count(*) FROM enrich_sends) AS cube_sends,
           (SELECT count(*) FROM eligible_sends) AS source_sends
)
WHERE difference <> 0
