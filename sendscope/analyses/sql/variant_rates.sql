-- uses: variant_counts
SELECT cohort_type, copy_variant,
       sum(sends)::BIGINT AS n, sum(human_replies)::BIGINT AS k, k / n AS p
FROM variant_counts
GROUP BY 1, 2
