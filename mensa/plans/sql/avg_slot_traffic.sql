{fact_table}
SELECT venue, slot, count(*) AS n, count(DISTINCT date) AS active_days,
       count(*) // count(DISTINCT date) AS avg_n
FROM t GROUP BY venue, slot
