{fact_table}
SELECT venue AS src, next_venue AS dst, count(*) AS n FROM visits WHERE next_ts IS NOT NULL GROUP BY 1, 2
