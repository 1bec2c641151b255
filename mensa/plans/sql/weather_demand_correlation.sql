{fact_table}
, d AS (SELECT date, count(*) AS n, CAST(sum(amount) AS DOUBLE) AS total FROM t GROUP BY date),
j AS (SELECT d.n, d.total, CAST(w.temp AS DOUBLE) AS temp, CAST(w.rain AS DOUBLE) AS rain, CAST(w.wind AS DOUBLE) AS wind
      FROM d JOIN daily_weather w USING (date)),
s AS (UNPIVOT j ON temp, rain, wind INTO NAME measure VALUE x)
SELECT measure, count(*) AS days,
       CASE WHEN stddev_pop(n) > 0 AND stddev_pop(x) > 0 THEN corr(n, x) END AS corr_n,
       CASE WHEN stddev_pop(total) > 0 AND stddev_pop(x) > 0 THEN corr(total, x) END AS corr_total
FROM s GROUP BY measure
