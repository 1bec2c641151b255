{fact_table}
, c AS (SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, venue, count(*) AS n FROM t GROUP BY 1, 2),
d AS (SELECT CAST(range AS INTEGER) AS weekday FROM range(0, 7))
SELECT d.weekday,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 1), 0) AS BIGINT) AS n_1,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 2), 0) AS BIGINT) AS n_2,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 3), 0) AS BIGINT) AS n_3,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 4), 0) AS BIGINT) AS n_4,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 5), 0) AS BIGINT) AS n_5,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 6), 0) AS BIGINT) AS n_6,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 7), 0) AS BIGINT) AS n_7
FROM d LEFT JOIN c USING (weekday) GROUP BY d.weekday
