{fact_table}
, tried AS (SELECT DISTINCT account_id, venue, stall FROM t),
users AS (SELECT venue, stall, count(*) AS n FROM tried GROUP BY venue, stall),
together AS (
    SELECT a.venue AS venue_a, a.stall AS stall_a, b.venue AS venue_b, b.stall AS stall_b, count(*) AS n
    FROM tried a JOIN tried b ON a.account_id = b.account_id AND (a.venue <> b.venue OR a.stall <> b.stall)
    GROUP BY ALL
),
alike AS (
    SELECT venue_a, stall_a, venue_b, stall_b, 1000000 * c.n // (a.n + b.n - c.n) AS likeness
    FROM together c
    JOIN users a ON a.venue = venue_a AND a.stall = stall_a
    JOIN users b ON b.venue = venue_b AND b.stall = stall_b
),
scores AS (
    SELECT account_id, venue_b AS venue, stall_b AS stall, sum(likeness) AS score
    FROM tried JOIN alike ON tried.venue = venue_a AND tried.stall = stall_a
    WHERE NOT EXISTS (
        SELECT 1 FROM tried own
        WHERE own.account_id = tried.account_id AND own.venue = venue_b AND own.stall = stall_b
    )
    GROUP BY ALL HAVING sum(likeness) > 0
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, venue, stall) AS rank, venue, stall, score
FROM scores
QUALIFY rank <= 3
