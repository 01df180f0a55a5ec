-- uses: reported_sends AS period, class_rates
SELECT * FROM class_rates
