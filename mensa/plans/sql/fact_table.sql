-- The merge as DuckDB SQL: validated trades, latest dimension lines, daily
-- weather and the fact table t.  Query files splice this in as {fact_table}.
WITH
validated AS (
    SELECT account_id, merchant_id, syscode, received_at,
           ts AS raw_ts, amount_cents AS raw_amount_cents,
           CASE
               WHEN ts IS NULL OR amount_cents IS NULL THEN 'short_line'
               WHEN account_id IS NULL THEN 'no_account'
               WHEN NOT regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    OR try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_ts'
               WHEN NOT regexp_full_match(amount_cents, '-?[0-9]+(\.0)?')
                    OR TRY_CAST(regexp_replace(amount_cents, '\.0$', '') AS BIGINT) IS NULL THEN 'bad_amount'
           END AS reason,
           try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts,
           TRY_CAST(regexp_replace(amount_cents, '\.0$', '') AS BIGINT) AS amount_cents
    FROM card_trades
),
deliveries AS (
    SELECT account_id, merchant_id, syscode, received_at, ts, amount_cents
    FROM validated WHERE reason IS NULL
),
clean AS (
    SELECT DISTINCT account_id, merchant_id, ts, amount_cents FROM deliveries
),
account_latest AS (
    SELECT * FROM card_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) = 1
),
account_dim AS (
    SELECT account_id,
           CASE gender WHEN '男' THEN 'M' WHEN '女' THEN 'F' END AS gender,
           CAST(2032 - birth_year AS INTEGER) AS age,
           CAST(2032 - entry_year AS INTEGER) AS study_year,
           CASE student_type WHEN '本科' THEN 'U' WHEN '硕士' THEN 'M' WHEN '博士' THEN 'P' END AS student_type
    FROM account_latest
    WHERE gender IN ('男', '女') AND student_type IN ('本科', '硕士', '博士')
      AND birth_year IS NOT NULL AND entry_year IS NOT NULL
),
dining AS (
    SELECT merchant_id, stall, venue_code AS venue
    FROM card_merchants
    WHERE venue_code BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY line_no DESC) = 1
),
samples AS (
    SELECT DISTINCT stamp, station, temp, rain, humidity, wind FROM weather_samples
),
dated_samples AS (
    SELECT CASE WHEN regexp_full_match(substr(stamp, 1, 8), '[0-9]{8}')
                THEN CAST(try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) END AS date,
           temp, rain, wind
    FROM samples
),
daily_weather AS (
    SELECT date,
           max(CAST(temp AS DECIMAL(10,1))) AS temp,
           CAST(sum(CAST(rain AS DECIMAL(10,1))) AS DECIMAL(10,1)) AS rain,
           max(CAST(wind AS DECIMAL(10,1))) AS wind
    FROM dated_samples
    WHERE date IS NOT NULL AND temp IS NOT NULL AND rain IS NOT NULL AND wind IS NOT NULL
    GROUP BY date
),
t AS (
    SELECT c.account_id, c.merchant_id, c.ts,
           CAST(c.ts AS DATE) AS date,
           CAST(hour(c.ts) * 6 + minute(c.ts) // 10 AS INTEGER) AS slot,
           CASE WHEN isodow(c.ts) <= 5 THEN 'WD' ELSE 'WE' END AS day_type,
           CAST(CAST(c.amount_cents AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount,
           a.gender, a.age, a.study_year, a.student_type,
           m.stall, m.venue,
           w.temp, w.rain, w.wind
    FROM clean c
    JOIN dining m ON c.merchant_id = m.merchant_id
    JOIN account_dim a ON c.account_id = a.account_id
    LEFT JOIN daily_weather w ON CAST(c.ts AS DATE) = w.date
),
tc AS (
    SELECT *,
           CASE WHEN student_type = 'U' AND study_year BETWEEN 1 AND 4 THEN 'U' || CAST(study_year AS VARCHAR)
                WHEN student_type = 'M' THEN 'M'
                WHEN student_type = 'P' THEN 'P'
                ELSE 'W' END AS cohort
    FROM t
),
visits AS (
    SELECT account_id, venue, stall, ts,
           lead(venue) OVER w AS next_venue,
           lead(stall) OVER w AS next_stall,
           lead(ts) OVER w AS next_ts
    FROM t
    WINDOW w AS (PARTITION BY account_id ORDER BY ts, merchant_id, amount)
)
