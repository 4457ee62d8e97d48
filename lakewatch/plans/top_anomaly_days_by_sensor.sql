-- top_anomaly_days_by_sensor: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH d AS (
    SELECT sensor_type, year, month, day, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies
    FROM lake_readings WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY anomalies DESC, year, month, day) AS rn FROM d
)
SELECT sensor_type, year, month, day, anomalies FROM r WHERE rn <= 5
