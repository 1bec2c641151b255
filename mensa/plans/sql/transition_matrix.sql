{fact_table}
, e AS (SELECT venue AS src, next_venue AS dst, count(*) AS n FROM visits WHERE next_ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(range AS INTEGER) AS src FROM range(1, 8))
SELECT s.src,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 1), 0) AS BIGINT) AS to_1,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 2), 0) AS BIGINT) AS to_2,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 3), 0) AS BIGINT) AS to_3,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 4), 0) AS BIGINT) AS to_4,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 5), 0) AS BIGINT) AS to_5,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 6), 0) AS BIGINT) AS to_6,
       CAST(coalesce(sum(n) FILTER (WHERE dst = 7), 0) AS BIGINT) AS to_7
FROM s LEFT JOIN e USING (src) GROUP BY s.src
