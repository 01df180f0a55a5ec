WITH vocabulary(industry, texts) AS (
    -- Each vertical with the exact vendor texts that stand for it.
    VALUES ('tech_it', ['software', 'saas', 'tech', 'information technology']),
           ('manufacturing', ['manufacturing', 'industrial', 'factories']),
           ('healthcare', ['healthcare', 'medical', 'clinic', 'pharma']),
           ('b2c_trades', ['construction', 'contracting', 'trades_b2c']),
           ('b2b_pro_services', ['consulting', 'legal', 'accounting', 'b2b_services']),
           ('transport_logistics', ['logistics', 'transport', 'shipping', 'trucking'])
)
SELECT lead_id,
       lead_source_raw AS lead_source,
       -- The vendors whose leads make up the intent cohort.
       if(lead_source_raw IN ('intent_vendor_a', 'intent_vendor_b', 'intent_vendor_c'),
          'intent', 'prospecting') AS cohort_type,
       coalesce(known.industry, 'other') AS industry
FROM leads
LEFT JOIN (SELECT industry, unnest(texts) AS industry_raw FROM vocabulary) known
    USING (industry_raw)
