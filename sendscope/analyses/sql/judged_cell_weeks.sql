-- uses: weekly_rates
WITH histories AS (
    SELECT *, count(*) OVER past AS n, sum(units) OVER past AS s, sum(units * units) OVER past AS q
    FROM weekly_rates
    WHERE grain = 'send_week,sender_esp,recipient_class,lead_source' AND sends >= 20
    WINDOW past AS (
        PARTITION BY sender_esp, recipient_class, lead_source ORDER BY send_week
        RANGE BETWEEN INTERVAL 84 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
)
SELECT *,
       CASE WHEN n < 6 THEN 'grace'
            WHEN (n * units - s) * (n * units - s) * (n - 1) <= 4 * n * (n * q - s * s)
                THEN 'normal'
            WHEN n * units < s THEN 'decay'
            ELSE 'spike' END AS status
FROM histories
