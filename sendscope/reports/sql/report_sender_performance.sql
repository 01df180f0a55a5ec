-- uses: reported_sends AS period, platform_ranks
SELECT * FROM platform_ranks
