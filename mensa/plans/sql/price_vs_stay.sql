{fact_table}
, s AS (SELECT venue, stall, count(*) AS n, sum(amount) AS total FROM t GROUP BY venue, stall),
r AS (
    SELECT venue, stall,
           count(*) FILTER (WHERE next_ts IS NOT NULL AND next_venue = venue AND next_stall = stall) AS stay,
           count(*) FILTER (WHERE next_ts IS NOT NULL) AS out
    FROM visits GROUP BY venue, stall
)
SELECT s.venue, s.stall, CAST(round(CAST(s.total AS DECIMAL(38,10)) / s.n, 2) AS DOUBLE) AS price,
       CASE WHEN r.out > 0 THEN CAST(round(CAST(100 * r.stay AS DECIMAL(38,10)) / r.out, 2) AS DOUBLE) END AS stay_pct
FROM s JOIN r USING (venue, stall)
