{fact_table}
SELECT date, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM t WHERE temp IS NULL GROUP BY date
