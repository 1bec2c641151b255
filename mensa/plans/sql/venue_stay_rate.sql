{fact_table}
SELECT venue, count(*) FILTER (WHERE next_venue = venue) AS stay, count(*) AS out,
       100.0 * count(*) FILTER (WHERE next_venue = venue) / count(*) AS stay_pct
FROM visits WHERE next_ts IS NOT NULL GROUP BY venue
