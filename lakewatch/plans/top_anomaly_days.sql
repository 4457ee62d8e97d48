-- top_anomaly_days: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT year, month, day, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies
FROM lake_readings WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3 ORDER BY anomalies DESC, year, month, day LIMIT 5
