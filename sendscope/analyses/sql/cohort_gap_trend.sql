-- uses: enrich_sends
WITH weekly AS (
    SELECT send_week,
           count(*) FILTER (cohort_type = 'intent') AS intent_sends,
           count(*) FILTER (cohort_type = 'prospecting') AS prospecting_sends,
           count(*) FILTER (cohort_type = 'intent' AND opportunity) AS intent_opps,
           count(*) FILTER (cohort_type = 'prospecting' AND opportunity) AS prospecting_opps
    FROM enrich_sends
    WHERE send_week IS NOT NULL
    GROUP BY ALL
)
SELECT send_week, intent_sends, prospecting_sends,
       round(intent_sends / nullif(intent_opps, 0))::BIGINT AS intent_emails_per_opp,
       round(prospecting_sends / nullif(prospecting_opps, 0))::BIGINT
           AS prospecting_emails_per_opp,
       intent_opps * prospecting_sends / nullif(intent_sends * prospecting_opps, 0) AS gap_ratio,
       100 * intent_sends / (intent_sends + prospecting_sends) AS intent_share_pct
FROM weekly
