WITH t AS (SELECT sensor_type, source, event_time::TIMESTAMP AS t, max(value) AS value FROM lake_readings
           WHERE source IS NOT NULL AND event_time IS NOT NULL AND isfinite(value) GROUP BY ALL),
held AS (SELECT *, least(coalesce(lead(t) OVER (PARTITION BY sensor_type, source ORDER BY t), t + INTERVAL 24 HOUR), t + INTERVAL 24 HOUR) AS until FROM t),
days AS (SELECT *, unnest([t::DATE, t::DATE + 1])::DATE AS event_date FROM held),
parts AS (SELECT *, epoch_us(least(until, event_date::TIMESTAMP + INTERVAL 1 DAY)) - epoch_us(greatest(t, event_date::TIMESTAMP)) AS us FROM days)
SELECT sensor_type, source, event_date, sum(us) / 1e6, sum(value * us) / sum(us) FROM parts WHERE us > 0 GROUP BY ALL
