{fact_table}
SELECT venue, stall,
       count(*) FILTER (WHERE next_ts IS NOT NULL AND next_venue = venue AND next_stall = stall) AS stay,
       count(*) FILTER (WHERE next_ts IS NOT NULL) AS out,
       CASE WHEN count(*) FILTER (WHERE next_ts IS NOT NULL) > 0 THEN
            100.0 * count(*) FILTER (WHERE next_ts IS NOT NULL AND next_venue = venue AND next_stall = stall)
            / count(*) FILTER (WHERE next_ts IS NOT NULL) END AS stay_pct
FROM visits GROUP BY venue, stall
