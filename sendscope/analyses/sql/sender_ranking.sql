-- uses: sends_of_last_four_weeks AS period, platform_ranks
SELECT * FROM platform_ranks
