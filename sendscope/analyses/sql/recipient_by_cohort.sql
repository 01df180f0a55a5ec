-- uses: sends_of_last_four_weeks AS period, class_rates
SELECT * FROM class_rates
