{fact_table}
, nd AS (SELECT count(DISTINCT date) AS d FROM t),
v AS (SELECT venue, count(*) // (SELECT d FROM nd) AS traffic FROM t GROUP BY venue),
vn AS (SELECT venue, traffic, CAST(row_number() OVER (ORDER BY venue) AS INTEGER) AS id FROM v),
s AS (SELECT venue, stall, count(*) // (SELECT d FROM nd) AS traffic FROM t GROUP BY venue, stall),
sn AS (SELECT venue, stall, traffic, CAST((SELECT count(*) FROM vn) + row_number() OVER (ORDER BY venue, stall COLLATE "C") AS INTEGER) AS id FROM s)
, nodes AS (
SELECT 0 AS id, CAST(NULL AS INTEGER) AS parent_id, 0 AS depth, 2 AS category, CAST(NULL AS INTEGER) AS venue,
       CAST(NULL AS VARCHAR) AS stall, CAST(NULL AS BIGINT) AS traffic, CAST(5 AS BIGINT) AS value
UNION ALL
SELECT id, 0, 1, 1, venue, NULL, traffic, traffic // 3 FROM vn
UNION ALL
SELECT sn.id, vn.id, 2, 0, sn.venue, sn.stall, sn.traffic, sn.traffic FROM sn JOIN vn USING (venue)
)
SELECT parent_id AS source, id AS target, 1 AS weight FROM nodes WHERE parent_id IS NOT NULL
