SELECT *
FROM leads
-- The sources that are known to be intent vendors or prospecting platforms.
WHERE (lead_source_raw IN (
    'intent_vendor_a', 'intent_vendor_b', 'intent_vendor_c',
    'prospecting_platform_a', 'prospecting_platform_b', 'prospecting_platform_c'
)) IS NOT TRUE
