WITH r AS (SELECT * FROM lake_readings WHERE source IS NOT NULL AND event_time IS NOT NULL),
anomalies AS (SELECT DISTINCT a.sensor_type, source, event_time, value, s.sensor AS context_sensor
              FROM r AS a JOIN sensor_rules AS s ON s.sensor <> a.sensor_type WHERE is_anomaly),
newest AS (SELECT sensor_type, source, event_time, max(value) AS value FROM r GROUP BY ALL)
SELECT a.sensor_type, a.source, a.event_time, a.value, a.context_sensor, n.event_time, n.value
FROM anomalies AS a ASOF LEFT JOIN newest AS n
  ON n.sensor_type = a.context_sensor AND n.source = a.source AND n.event_time <= a.event_time
