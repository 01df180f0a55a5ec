-- uses: enrich_sends AS period, platform_moves
SELECT * FROM platform_moves
