-- uses: check_total_sends, check_duplicate_sends, uncovered_recent_dates, check_industry_coverage
-- uses: check_source_mapping
-- The other five checks cannot fail on a fresh cube.
SELECT check_name,
       to_json(struct_pack(cube_sends, source_sends, difference))::VARCHAR AS detail
FROM check_total_sends
UNION ALL
SELECT check_name, to_json(struct_pack(send_id, duplicate_count))::VARCHAR
FROM check_duplicate_sends
UNION ALL
SELECT check_name, to_json(struct_pack(missing_date))::VARCHAR FROM uncovered_recent_dates
UNION ALL
SELECT check_name, to_json(struct_pack(other_sends, total_sends, other_pct))::VARCHAR
FROM check_industry_coverage
UNION ALL
SELECT check_name, to_json(struct_pack(lead_source_raw))::VARCHAR FROM check_source_mapping
