{fact_table}
SELECT venue AS src_venue, stall AS src_stall, next_venue AS dst_venue, next_stall AS dst_stall, count(*) AS n
FROM visits WHERE next_ts IS NOT NULL GROUP BY 1, 2, 3, 4
