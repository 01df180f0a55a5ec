-- uses: sends_of_last_four_weeks AS period, industry_platform_ranks
SELECT * FROM industry_platform_ranks
