WITH r AS (SELECT DISTINCT sensor_type, source, event_time, value FROM lake_readings
           WHERE source IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)),
whole AS (SELECT sensor_type, source, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s, max(event_time) AS last_at
          FROM r GROUP BY ALL HAVING min(event_time) < max(event_time) AND min(value) < max(value)),
sums AS (SELECT *, sum(value - m) OVER (PARTITION BY sensor_type, source ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS d
         FROM r JOIN whole USING (sensor_type, source)),
shifts AS (SELECT sensor_type, source, min(event_time) AS shift_at
           FROM (SELECT *, max(abs(d)) OVER (PARTITION BY sensor_type, source) AS peak FROM sums WHERE event_time < last_at)
           WHERE abs(d) >= peak * (1 - 1e-9) GROUP BY ALL)
SELECT sensor_type, source, any_value(n), any_value(shift_at), avg(value) FILTER (event_time <= shift_at), avg(value) FILTER (event_time > shift_at),
       max(abs(d)) FILTER (event_time = shift_at) / (any_value(s) * sqrt(any_value(n)))
FROM sums JOIN shifts USING (sensor_type, source) GROUP BY sensor_type, source
