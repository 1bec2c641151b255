{fact_table}
SELECT venue, stall, count(*) AS n, count(*) // (SELECT count(DISTINCT date) FROM t) AS avg_daily_n
FROM t GROUP BY venue, stall
