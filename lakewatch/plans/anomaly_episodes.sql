WITH t AS (SELECT sensor_type, source, event_time, bool_or(is_anomaly) AS bad,
                  min(value) FILTER (is_anomaly) AS lo, max(value) FILTER (is_anomaly) AS hi
           FROM lake_readings WHERE source IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
w AS (SELECT *, lead(event_time) OVER s AS next_at, row_number() OVER s
             - row_number() OVER (PARTITION BY sensor_type, source, bad ORDER BY event_time) AS run
      FROM t WINDOW s AS (PARTITION BY sensor_type, source ORDER BY event_time))
SELECT sensor_type, source, min(event_time), max(event_time), CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END, count(*), min(lo), max(hi)
FROM w WHERE bad GROUP BY sensor_type, source, run
