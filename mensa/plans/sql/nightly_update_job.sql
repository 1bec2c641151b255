{fact_table}
, entered AS (
    SELECT account_id, merchant_id, ts, CAST(CAST(amount_cents AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount,
           CAST(min(received_at) AS DATE) AS received_date
    FROM deliveries GROUP BY account_id, merchant_id, ts, amount_cents
),
added AS (
    SELECT received_date, venue, date, count(*) AS n, sum(amount) AS total
    FROM t JOIN entered USING (account_id, merchant_id, ts, amount)
    GROUP BY received_date, venue, date
)
SELECT received_date, venue, date,
       sum(n) OVER w - n AS old_n, sum(n) OVER w AS new_n,
       sum(total) OVER w - total AS old_total, sum(total) OVER w AS new_total
FROM added
WINDOW w AS (PARTITION BY venue, date ORDER BY received_date)
