-- uses: reported_sends AS period, industry_platform_ranks
SELECT * EXCLUDE (min_sends) FROM industry_platform_ranks WHERE min_sends = 100
