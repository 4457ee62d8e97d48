-- recent_daily_stats_all_sensors: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH d AS (
    SELECT sensor_type, year, month, day, CAST(count(value) AS BIGINT) AS record_count, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM lake_readings WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY year DESC, month DESC, day DESC) AS rn FROM d
)
SELECT sensor_type, printf('%04d-%02d-%02d', year, month, day) AS date, record_count, avg_value, min_value, max_value
FROM r WHERE rn <= 7 ORDER BY sensor_type, year, month, day
