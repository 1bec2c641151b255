WITH per_row AS (
    SELECT stamp, station, temp, rain, humidity, wind, count(*) AS copies
    FROM weather_samples GROUP BY ALL
), dated AS (
    SELECT CASE WHEN regexp_full_match(substr(stamp, 1, 8), '[0-9]{8}')
                THEN CAST(try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) END AS date, *
    FROM per_row
)
SELECT date, CAST(sum(copies) AS BIGINT) AS samples, CAST(sum(copies - 1) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE temp IS NULL OR rain IS NULL OR wind IS NULL) AS skipped,
       count(*) FILTER (WHERE temp IS NOT NULL AND rain IS NOT NULL AND wind IS NOT NULL) AS used
FROM dated WHERE date IS NOT NULL GROUP BY date
