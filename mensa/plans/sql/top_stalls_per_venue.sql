{fact_table}
, s AS (SELECT venue, stall, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM t GROUP BY venue, stall),
r AS (SELECT venue, CAST(row_number() OVER (PARTITION BY venue ORDER BY n DESC, total DESC, stall COLLATE "C" ASC) AS INTEGER) AS rank, stall, n, total FROM s)
SELECT * FROM r WHERE rank <= 10
