-- uses: enrich_sends, counted_sends
SELECT *
FROM (
    VALUES ('human_replies',
            (SELECT count(*) FROM enrich_sends WHERE human_reply),
            (SELECT count(*) FROM counted_sends WHERE human_reply)),
           ('opportunities',
            (SELECT count(*) FROM enrich_sends WHERE opportunity),
            (SELECT count(*) FROM counted_sends WHERE opportunity))
) totals(measure, cube_value, source_value)
WHERE cube_value <> source_value
