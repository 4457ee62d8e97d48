-- reflag_curated: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT l.sensor_type, l.value, l.unit, l.event_time,
       coalesce(l.value < r.anomaly_below, false) OR coalesce(l.value > r.anomaly_above, false) AS is_anomaly,
       l.source, l.year, l.month, l.day
FROM lake_readings l JOIN sensor_rules r ON l.sensor_type = r.sensor
