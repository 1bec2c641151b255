{fact_table}
, d AS (SELECT venue, date, count(*) AS n FROM t GROUP BY venue, date)
SELECT venue, max(n) AS max_n, arg_min(date, (-n, date)) AS max_date, min(n) AS min_n,
       arg_min(date, (n, date)) AS min_date, avg(n) AS mean_n, count(*) AS days
FROM d GROUP BY venue
