{fact_table}
SELECT account_id, merchant_id, ts, amount_cents, count(*) AS copies, count(DISTINCT syscode) AS syscodes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM deliveries GROUP BY ALL HAVING count(*) > 1
