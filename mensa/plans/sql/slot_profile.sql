{fact_table}
, g AS (SELECT CAST(v.range AS INTEGER) AS venue, CAST(s.range AS INTEGER) AS slot FROM range(1, 8) v, range(37, 93) s),
c AS (SELECT venue, slot, count(*) AS n, sum(amount) AS total FROM t GROUP BY venue, slot)
SELECT g.venue, g.slot, lpad(CAST(g.slot * 10 // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(g.slot * 10 % 60 AS VARCHAR), 2, '0') AS label,
       coalesce(c.n, 0) AS n, CAST(coalesce(c.total, 0) AS DECIMAL(28,2)) AS total,
       coalesce(CAST(c.total AS DOUBLE) / c.n, 0.0) AS mean
FROM g LEFT JOIN c USING (venue, slot)
