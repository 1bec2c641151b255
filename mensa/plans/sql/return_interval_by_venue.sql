{fact_table}
, p AS (SELECT venue, next_venue, (epoch_us(next_ts) - epoch_us(ts)) / 3600e6 AS gap FROM visits WHERE next_ts IS NOT NULL)
SELECT venue, count(*) AS pairs, count(*) FILTER (WHERE next_venue = venue) AS same_venue,
       avg(gap) AS mean_gap_hours, avg(gap) FILTER (WHERE next_venue = venue) AS mean_same_gap_hours
FROM p GROUP BY venue
