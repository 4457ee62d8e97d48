-- daily_sensor_stats: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT year, month, day, CAST(count(value) AS BIGINT) AS record_count, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM lake_readings WHERE sensor_type = 'temperature' AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
