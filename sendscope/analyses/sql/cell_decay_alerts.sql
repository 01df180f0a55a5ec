-- uses: judged_cell_weeks
SELECT cohort_type, sender_esp, recipient_class, lead_source, send_week, sends, hrr_pct,
       n AS history_weeks,
       s / nullif(n, 0) / 1e4 AS baseline,
       sqrt((n * q - s * s) / nullif(n * (n - 1), 0)) / 1e4 AS sigma,
       status
FROM judged_cell_weeks
