{fact_table}
, c AS (SELECT venue, count(*) AS n FROM t GROUP BY venue),
j AS (SELECT c.venue, s.lng, s.lat, c.n FROM c JOIN venue_sites s ON c.venue = s.venue_code)
SELECT venue, lng, lat, n, 100.0 * n / max(n) OVER () AS weight FROM j
