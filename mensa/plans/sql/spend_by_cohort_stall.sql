{fact_table}
SELECT cohort, venue, stall, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM tc GROUP BY cohort, venue, stall
