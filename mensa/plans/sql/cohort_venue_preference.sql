{fact_table}
SELECT cohort, venue, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS pct
FROM tc GROUP BY cohort, venue
