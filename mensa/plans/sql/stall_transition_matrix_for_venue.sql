{fact_table},
stalls AS (SELECT DISTINCT stall FROM t WHERE venue = 1)
SELECT a.stall AS src_stall, b.stall AS dst_stall,
       (SELECT count(*) FROM visits v
        WHERE v.venue = 1 AND v.next_venue = 1 AND v.stall = a.stall AND v.next_stall = b.stall) AS n
FROM stalls a CROSS JOIN stalls b
