{fact_table}
, used AS (SELECT account_id, venue, count(*) AS n FROM t GROUP BY ALL),
closing AS (
    SELECT account_id, t.venue AS closed, slot, count(*) AS visits,
           (SELECT sum(n) FROM used u WHERE u.account_id = t.account_id AND u.venue <> t.venue) AS others
    FROM t GROUP BY ALL
),
moved AS (
    SELECT closed, u.venue, slot, visits * u.n / others AS extra
    FROM closing c JOIN used u ON u.account_id = c.account_id AND u.venue <> closed
    UNION ALL
    SELECT closed, 0, slot, visits FROM closing WHERE others IS NULL
),
present AS (SELECT venue, slot, count(*) AS n FROM t GROUP BY ALL)
SELECT closed, venue, slot, coalesce(any_value(n), 0) AS n, CAST(sum(extra) AS DOUBLE) AS extra
FROM moved LEFT JOIN present USING (venue, slot)
GROUP BY closed, venue, slot
