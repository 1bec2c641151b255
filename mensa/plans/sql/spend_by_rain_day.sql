{fact_table}
, banded AS (
    SELECT *, CASE WHEN rain <= 1 THEN 0 WHEN rain <= 5 THEN 1 WHEN rain <= 20 THEN 2 WHEN rain <= 100 THEN 3 ELSE 4 END AS band
    FROM t WHERE day_type = 'WD' AND date BETWEEN DATE '2031-10-08' AND DATE '2031-12-31' AND rain IS NOT NULL
)
SELECT band, date, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM banded GROUP BY band, date
