-- uses: source_decline_streaks, reported_sends AS period, platform_moves
SELECT cohort_type, 'move_platform' AS action, from_esp AS subject, to_esp AS target,
       impact_low, impact_high
FROM platform_moves
UNION ALL
SELECT cohort_type, 'review_source', lead_source, NULL, NULL, NULL
FROM source_decline_streaks
WHERE flagged AND send_week = DATE '2025-05-26'
