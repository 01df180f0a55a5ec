-- uses: variant_rates
WITH coded AS (
    SELECT *, if(copy_variant[2] = '1', -1, 1) AS s, if(copy_variant[4] = '1', -1, 1) AS b,
           if(copy_variant[6] = '1', -1, 1) AS c
    FROM variant_rates
    WHERE regexp_full_match(copy_variant, 'S[12]B[12]C[12]')
), contrasts AS (
    SELECT *, unnest(['S', 'B', 'C', 'SB', 'SC', 'BC', 'SBC']) AS term,
           unnest([s, b, c, s * b, s * c, b * c, s * b * c]) AS sign
    FROM coded
)
SELECT cohort_type, term,
       if(abs(25 * sum(sign * p)) <= 1e-9, 0, 25 * sum(sign * p)) AS effect_points,
       25 * sqrt(sum(p * (1 - p) / n)) AS std_error_points
FROM contrasts
GROUP BY ALL
HAVING count(*) = 8
