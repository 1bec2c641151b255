{fact_table}
SELECT account_id, merchant_id, syscode, raw_ts AS ts, raw_amount_cents AS amount_cents, received_at, reason
FROM validated WHERE reason IS NOT NULL
