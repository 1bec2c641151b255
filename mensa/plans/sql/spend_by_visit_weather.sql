{fact_table}
-- Each transaction with the latest usable weather sample at most an hour before it.
, timed_samples AS (
    SELECT DISTINCT try_strptime(stamp, '%Y%m%d%H%M') AS stamp, temp, rain
    FROM weather_samples
    WHERE regexp_full_match(stamp, '[0-9]{12}') AND temp IS NOT NULL AND rain IS NOT NULL AND wind IS NOT NULL
),
weathered AS (
    SELECT t.venue, t.ts, t.date, t.amount, s.temp, s.rain
    FROM t ASOF JOIN timed_samples s ON t.ts >= s.stamp
    WHERE t.ts <= s.stamp + INTERVAL 1 HOUR
)
SELECT
    venue,
    CAST(hour(ts) AS INTEGER) AS hour,
    CAST((greatest(least(CAST(trunc(temp) AS INTEGER), 29), 5) - 5) // 5 AS INTEGER) AS band,
    rain > 0 AS raining,
    count(*) AS n,
    sum(amount) AS total,
    CAST(sum(amount) AS DOUBLE) / count(*) AS mean,
    count(DISTINCT date) AS days
FROM weathered
GROUP BY ALL
