-- uses: weekly_rates
SELECT now.cohort_type, now.lead_source, now.send_week,
       count(*)::INTEGER AS weeks_in_window,
       sum(near.sends)::BIGINT AS window_sends,
       sum(near.human_replies)::BIGINT AS window_replies,
       round(1e6 * window_replies / window_sends) / 1e4 AS rolling_hrr_pct
FROM weekly_rates now
JOIN weekly_rates near
    ON near.grain = now.grain AND near.lead_source IS NOT DISTINCT FROM now.lead_source
    AND now.send_week - near.send_week IN (0, 7, 14)
WHERE now.grain = 'send_week,lead_source'
GROUP BY 1, 2, 3
