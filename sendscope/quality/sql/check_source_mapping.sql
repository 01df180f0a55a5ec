-- uses: recent_leads AS leads, leads_of_unlisted_sources
SELECT DISTINCT 'CHECK 10: Unmapped lead source' AS check_name, lead_source_raw
FROM leads_of_unlisted_sources
