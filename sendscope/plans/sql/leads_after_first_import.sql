-- uses: deliveries_of_first_cycle AS lead_deliveries, import_leads
SELECT * FROM import_leads
