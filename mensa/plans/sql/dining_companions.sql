{fact_table},
payments AS (
    SELECT account_id, ts, date, venue,
           lead(account_id) OVER w AS next_account, lead(ts) OVER w AS next_ts
    FROM t WINDOW w AS (PARTITION BY merchant_id ORDER BY ts, account_id, amount)
)
SELECT least(account_id, next_account) AS account_a, greatest(account_id, next_account) AS account_b,
       count(*) AS meetings, count(DISTINCT date) AS days, count(DISTINCT venue) AS venues
FROM payments
WHERE account_id <> next_account AND next_ts <= ts + INTERVAL 60 SECONDS
GROUP BY 1, 2 HAVING count(DISTINCT date) >= 2
