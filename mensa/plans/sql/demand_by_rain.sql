{fact_table}
, banded AS (
    SELECT date, CASE WHEN rain <= 1 THEN 0 WHEN rain <= 5 THEN 1 WHEN rain <= 20 THEN 2 WHEN rain <= 100 THEN 3 ELSE 4 END AS band,
           count(*) AS n, sum(amount) AS total
    FROM t WHERE day_type = 'WD' AND date BETWEEN DATE '2031-10-08' AND DATE '2031-12-31' AND rain IS NOT NULL GROUP BY ALL
)
SELECT band, count(*) AS days, CAST(sum(n) // count(*) AS BIGINT) AS avg_daily_n,
       CAST(floor(sum(total) / count(*)) AS BIGINT) AS avg_daily_total
FROM banded GROUP BY band
