{fact_table}
, d AS (SELECT venue, date, count(*) AS n, sum(amount) AS total FROM t GROUP BY venue, date)
SELECT date,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 1), 0) AS BIGINT) AS n_1,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 2), 0) AS BIGINT) AS n_2,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 3), 0) AS BIGINT) AS n_3,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 4), 0) AS BIGINT) AS n_4,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 5), 0) AS BIGINT) AS n_5,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 6), 0) AS BIGINT) AS n_6,
       CAST(coalesce(sum(n) FILTER (WHERE venue = 7), 0) AS BIGINT) AS n_7,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 1), 0) AS DECIMAL(28,2)) AS total_1,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 2), 0) AS DECIMAL(28,2)) AS total_2,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 3), 0) AS DECIMAL(28,2)) AS total_3,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 4), 0) AS DECIMAL(28,2)) AS total_4,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 5), 0) AS DECIMAL(28,2)) AS total_5,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 6), 0) AS DECIMAL(28,2)) AS total_6,
       CAST(coalesce(sum(total) FILTER (WHERE venue = 7), 0) AS DECIMAL(28,2)) AS total_7,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 1) AS DOUBLE) / sum(n) FILTER (WHERE venue = 1), 0.0) AS mean_1,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 2) AS DOUBLE) / sum(n) FILTER (WHERE venue = 2), 0.0) AS mean_2,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 3) AS DOUBLE) / sum(n) FILTER (WHERE venue = 3), 0.0) AS mean_3,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 4) AS DOUBLE) / sum(n) FILTER (WHERE venue = 4), 0.0) AS mean_4,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 5) AS DOUBLE) / sum(n) FILTER (WHERE venue = 5), 0.0) AS mean_5,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 6) AS DOUBLE) / sum(n) FILTER (WHERE venue = 6), 0.0) AS mean_6,
       coalesce(CAST(sum(total) FILTER (WHERE venue = 7) AS DOUBLE) / sum(n) FILTER (WHERE venue = 7), 0.0) AS mean_7
FROM d GROUP BY date
