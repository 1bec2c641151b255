{fact_table}
SELECT venue, cohort, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY venue) AS pct
FROM tc GROUP BY venue, cohort
