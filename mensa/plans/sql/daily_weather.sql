{fact_table}
SELECT date, temp, rain, wind FROM daily_weather
