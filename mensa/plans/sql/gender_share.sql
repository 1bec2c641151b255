{fact_table}
SELECT venue, stall, gender, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY venue, stall) AS pct
FROM t GROUP BY venue, stall, gender
