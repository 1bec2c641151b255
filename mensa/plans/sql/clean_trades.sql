{fact_table}
SELECT account_id, merchant_id, ts, amount_cents FROM clean
