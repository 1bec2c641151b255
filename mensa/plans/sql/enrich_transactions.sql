{fact_table}
SELECT * FROM t
