-- uses: variant_rates
SELECT * EXCLUDE (p, q, r),
       100 * (p - q) / nullif(q, 0) AS lift_pct,
       (p - q) / nullif(sqrt(r * (1 - r) * (1 / sends + 1 / control_sends)), 0) AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS significant
FROM (
    SELECT cohort_type, tried.copy_variant, tried.n AS sends, tried.k AS human_replies,
           control.n AS control_sends, control.k AS control_replies,
           tried.p, control.p AS q, (tried.k + control.k) / (tried.n + control.n) AS r
    FROM variant_rates tried
    JOIN variant_rates control USING (cohort_type)
    WHERE control.copy_variant = 'S1B1C1' AND tried.copy_variant <> 'S1B1C1'
)
