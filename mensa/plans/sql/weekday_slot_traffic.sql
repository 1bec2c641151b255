{fact_table}
, days AS (SELECT isodow(date) - 1 AS weekday, count(DISTINCT date) AS days FROM t GROUP BY 1)
SELECT venue, CAST(isodow(date) - 1 AS INTEGER) AS weekday, slot, count(*) AS n, any_value(days.days) AS days,
       count(*) / any_value(days.days) AS avg_n
FROM t JOIN days ON isodow(t.date) - 1 = days.weekday
GROUP BY venue, 2, slot
