SELECT *, false AS is_new FROM leads
UNION ALL
SELECT lead_id, lead_source_raw, industry_raw,
       -- The vendors whose leads make up the intent cohort.
       if(lead_source_raw IN ('intent_vendor_a', 'intent_vendor_b', 'intent_vendor_c'),
          'intent', 'prospecting'),
       delivered_at, true
FROM lead_deliveries
ANTI JOIN leads USING (lead_id)
WHERE lead_id <> ''
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY delivered_at, delivery_row_id) = 1
