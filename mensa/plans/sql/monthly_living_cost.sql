{fact_table},
spending AS (
    SELECT c.account_id, CAST(date_trunc('month', c.ts) AS DATE) AS month, CAST(c.ts AS DATE) AS date,
           c.merchant_id IN (SELECT merchant_id FROM dining) AS is_dining, c.amount_cents
    FROM clean c WHERE c.merchant_id IN (SELECT merchant_id FROM card_merchants)
),
months AS (
    SELECT s.account_id, s.month,
           CASE WHEN a.student_type = 'U' AND a.study_year BETWEEN 1 AND 4 THEN 'U' || CAST(a.study_year AS VARCHAR)
                WHEN a.student_type IN ('M', 'P') THEN a.student_type ELSE 'W' END AS cohort,
           CAST(coalesce(sum(s.amount_cents) FILTER (is_dining), 0) AS BIGINT) AS dining_cents,
           CAST(coalesce(sum(s.amount_cents) FILTER (NOT is_dining), 0) AS BIGINT) AS other_cents,
           count(DISTINCT s.date) FILTER (is_dining) AS dining_days
    FROM spending s JOIN account_dim a ON s.account_id = a.account_id
    GROUP BY ALL
),
daily AS (
    SELECT *, CASE WHEN dining_days > 0 THEN
               sign(dining_cents) * ((2 * abs(dining_cents) + dining_days) // (2 * dining_days)) END AS per_day_cents
    FROM months
)
SELECT account_id, month, cohort,
       CAST(dining_cents * 0.01 AS DECIMAL(28,2)) AS dining_total,
       CAST(other_cents * 0.01 AS DECIMAL(28,2)) AS other_total,
       dining_days, CAST(per_day_cents * 0.01 AS DECIMAL(28,2)) AS per_day,
       CASE WHEN per_day_cents IS NOT NULL THEN
           100.0 * (rank() OVER (PARTITION BY month, cohort, per_day_cents IS NULL ORDER BY per_day_cents) - 1)
           / count(per_day_cents) OVER (PARTITION BY month, cohort) END AS lower_pct
FROM daily
