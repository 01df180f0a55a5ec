-- uses: feed_of_two_cycles AS send_sync_feed, deliveries_of_two_cycles AS lead_deliveries
-- uses: refresh_stored_cube
SELECT * FROM refresh_stored_cube
