{fact_table}
, flagged AS (
    SELECT c.*,
           CASE WHEN c.account_id NOT IN (SELECT account_id FROM card_accounts) THEN 'unknown_account'
                WHEN c.account_id NOT IN (SELECT account_id FROM account_dim) THEN 'undecodable_account'
                WHEN c.merchant_id IN (SELECT merchant_id FROM card_merchants)
                     AND c.merchant_id NOT IN (SELECT merchant_id FROM dining) THEN 'non_dining_merchant'
                WHEN c.merchant_id NOT IN (SELECT merchant_id FROM card_merchants) THEN 'unknown_merchant'
           END AS reason
    FROM clean c
)
SELECT reason, count(*) AS n, CAST(sum(CAST(amount_cents AS DECIMAL(20,0)) * 0.01) AS DECIMAL(28,2)) AS total
FROM flagged WHERE reason IS NOT NULL GROUP BY reason
