{fact_table},
numbered AS (
    SELECT v.*, CASE WHEN reason IS NULL THEN row_number() OVER (
               PARTITION BY reason, account_id, merchant_id, ts, amount_cents ORDER BY received_at) END AS delivery
    FROM validated v
),
grouped AS (
    SELECT CAST(received_at AS DATE) AS received_date, amount_cents,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN delivery > 1 THEN 'repeated'
                WHEN merchant_id IN (SELECT merchant_id FROM dining)
                     AND account_id IN (SELECT account_id FROM account_dim) THEN 'merged'
                ELSE 'dropped' END AS outcome
    FROM numbered
)
SELECT received_date, count(*) AS lines,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome = 'merged') AS merged,
       CAST(coalesce(sum(CAST(amount_cents AS DECIMAL(20,0)) * 0.01) FILTER (outcome = 'merged'), 0) AS DECIMAL(28,2)) AS merged_total
FROM grouped GROUP BY received_date
