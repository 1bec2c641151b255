{fact_table}
SELECT merchant_id, stall, venue FROM dining
