-- uses: feed_of_first_cycle AS send_sync_feed, deliveries_of_first_cycle AS lead_deliveries
-- uses: refresh_stored_cube
SELECT * FROM refresh_stored_cube
