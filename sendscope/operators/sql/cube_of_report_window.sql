-- uses: build_cube
SELECT * FROM build_cube WHERE send_week BETWEEN DATE '2025-05-12' AND DATE '2025-06-01'
