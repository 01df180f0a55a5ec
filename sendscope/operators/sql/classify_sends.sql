-- uses: dated_and_classed_sends
SELECT send_id, recipient_class, send_date, send_week,
       year(send_date)::INTEGER AS send_year,
       weekofyear(send_date)::INTEGER AS send_iso_week
FROM dated_and_classed_sends
