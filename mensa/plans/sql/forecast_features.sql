{fact_table}
, panel AS (
    SELECT venue, date, month(date) AS month, isodow(date) - 1 AS weekday,
           CAST(max(temp) AS DOUBLE) AS temp, CAST(max(rain) AS DOUBLE) AS rain, CAST(max(wind) AS DOUBLE) AS wind,
           count(*) AS n, sum(amount) AS total
    FROM t WHERE date BETWEEN DATE '2031-10-08' AND DATE '2031-12-31' GROUP BY venue, date
),
day_totals AS (SELECT date, sum(n) AS all_n, sum(total) AS all_total FROM panel GROUP BY date),
lagged AS (
    SELECT *, lag(date) OVER w AS prev_date, lag(n) OVER w AS prev_n, lag(total) OVER w AS prev_total
    FROM panel WINDOW w AS (PARTITION BY venue ORDER BY date)
),
features AS (
    SELECT l.venue, l.date, CAST(l.month AS DOUBLE) AS month, CAST(l.weekday AS DOUBLE) AS weekday,
           l.temp, l.rain, l.wind, CAST(l.prev_n AS DOUBLE) AS prev_n, CAST(l.prev_total AS DOUBLE) AS prev_total,
           CAST(d.all_n AS DOUBLE) AS prev_all_n, CAST(d.all_total AS DOUBLE) AS prev_all_total,
           CAST(l.n AS DOUBLE) AS n, CAST(l.total AS DOUBLE) AS total
    FROM lagged l JOIN day_totals d ON d.date = l.prev_date
    WHERE l.prev_date IS NOT NULL AND l.temp IS NOT NULL AND l.rain IS NOT NULL AND l.wind IS NOT NULL
),
folded AS (
    SELECT *, CAST(ntile(10) OVER (PARTITION BY venue ORDER BY date) - 1 AS INTEGER) AS fold FROM features
),
naive AS (
    SELECT venue, date, 'n' AS label, fold, n AS actual, prev_n AS prediction FROM folded
    UNION ALL
    SELECT venue, date, 'total', fold, total, prev_total FROM folded
),
fold_err AS (
    SELECT venue, label, fold, count(*) AS rows, avg(abs(actual - prediction)) AS mae FROM naive GROUP BY ALL
)
SELECT venue, date, month, weekday, temp, rain, wind, prev_n, prev_total, prev_all_n, prev_all_total, n, total FROM features
