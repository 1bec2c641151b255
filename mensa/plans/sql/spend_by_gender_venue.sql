{fact_table}
SELECT gender, venue, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM t GROUP BY gender, venue
