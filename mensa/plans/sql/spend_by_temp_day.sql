{fact_table}
, banded AS (
    SELECT *, CAST((greatest(least(CAST(trunc(temp) AS INTEGER), 29), 5) - 5) // 5 AS INTEGER) AS band
    FROM t WHERE temp IS NOT NULL
)
SELECT band, date, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM banded GROUP BY band, date
