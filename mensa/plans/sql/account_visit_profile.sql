{fact_table}
, pv AS (SELECT account_id, venue, count(*) AS n FROM t GROUP BY account_id, venue),
fav AS (SELECT account_id, arg_min(venue, (-n, venue)) AS favourite_venue, max(n) AS fav_n FROM pv GROUP BY account_id)
SELECT t.account_id, count(*) AS visits, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(DISTINCT venue) AS venues,
       any_value(fav.favourite_venue) AS favourite_venue, any_value(fav.fav_n) / count(*) AS favourite_share,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM t JOIN fav USING (account_id) GROUP BY t.account_id
