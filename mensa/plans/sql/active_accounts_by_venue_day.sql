{fact_table}
SELECT venue, date, count(DISTINCT account_id) AS accounts, count(*) AS n FROM t GROUP BY venue, date
