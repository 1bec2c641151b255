{fact_table}
SELECT 2 AS level, venue, stall, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean FROM t GROUP BY venue, stall
UNION ALL
SELECT 1, venue, NULL, count(*), CAST(sum(amount) AS DECIMAL(28,2)), CAST(sum(amount) AS DOUBLE) / count(*) FROM t GROUP BY venue
UNION ALL
SELECT 0, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(28,2)), CAST(sum(amount) AS DOUBLE) / count(*) FROM t
