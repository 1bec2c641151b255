{fact_table}
, banded AS (
    SELECT date, CAST((greatest(least(CAST(trunc(temp) AS INTEGER), 29), 5) - 5) // 5 AS INTEGER) AS band, count(*) AS n, sum(amount) AS total
    FROM t WHERE temp IS NOT NULL GROUP BY ALL
)
SELECT band, count(*) AS days, CAST(sum(n) // count(*) AS BIGINT) AS avg_daily_n,
       CAST(floor(sum(total) / count(*)) AS BIGINT) AS avg_daily_total
FROM banded GROUP BY band
