-- uses: refresh_stored_cube
SELECT * FROM refresh_stored_cube WHERE send_week = DATE '2025-06-09'
