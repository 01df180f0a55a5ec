-- uses: enrich_sends
WITH RECURSIVE contacts AS (
    SELECT DISTINCT lead_id, cohort_type, nullif(lower(trim(recipient_email, ' ')), '') AS mailbox
    FROM enrich_sends
), links AS (
    SELECT DISTINCT here.lead_id AS near, there.lead_id AS far
    FROM contacts here
    JOIN contacts there USING (mailbox)
), reachable AS (
    SELECT lead_id, cohort_type, lead_id AS near FROM contacts
    UNION
    SELECT lead_id, cohort_type, far FROM reachable JOIN links USING (near)
)
SELECT *, count(*) OVER members AS group_size,
       min(cohort_type) OVER members <> max(cohort_type) OVER members AS mixed_cohorts
FROM (SELECT lead_id, cohort_type, min(near) AS group_id FROM reachable GROUP BY ALL)
WINDOW members AS (PARTITION BY group_id)
