{fact_table}
SELECT venue, date, CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(max(temp) AS DOUBLE) AS temp, CAST(max(rain) AS DOUBLE) AS rain, CAST(max(wind) AS DOUBLE) AS wind,
       count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total, CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM t GROUP BY venue, date
