-- closed_windows: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}, {windows}
SELECT window_start, window_end, sensor_type, avg_value, min_value, max_value, observation_count, anomaly_count, year, month, day
FROM windows
WHERE window_end <= (SELECT max(event_time) FROM curated) - INTERVAL 2 MINUTE
