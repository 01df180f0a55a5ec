-- uses: deliveries_but_the_late AS lead_deliveries, import_leads
SELECT * FROM import_leads
