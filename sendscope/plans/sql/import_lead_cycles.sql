-- uses: leads_after_first_import, leads_before_late_import, import_leads
SELECT cycle,
       if(cycle = min(cycle) OVER (PARTITION BY lead_id), 'appended', 'corrected') AS action,
       * EXCLUDE (cycle, is_new)
FROM (
    SELECT min(cycle) AS cycle, * EXCLUDE (cycle)
    FROM (
        SELECT 1 AS cycle, * FROM leads_after_first_import
        UNION ALL SELECT 2, * FROM leads_before_late_import
        UNION ALL SELECT 3, * FROM import_leads
    )
    WHERE is_new
    GROUP BY ALL
)
