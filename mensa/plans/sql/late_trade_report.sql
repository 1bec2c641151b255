{fact_table}
, per_key AS (
    SELECT account_id, merchant_id, ts, amount_cents, count(*) AS copies,
           count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > CAST(3600000000 AS BIGINT)) AS late,
           max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
    FROM deliveries GROUP BY ALL
)
SELECT CAST(ts AS DATE) AS date, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(late) AS BIGINT) AS late_rows,
       max(max_delay_s) / 3600.0 AS max_delay_hours, CAST(sum(copies - 1) AS BIGINT) AS resent
FROM per_key GROUP BY 1
