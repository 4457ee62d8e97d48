-- paired_temperature_humidity: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings},
pairs AS (
    SELECT t.source, t.event_time AS temperature_time, t.value AS temperature, h.event_time AS humidity_time, h.value AS humidity
    FROM curated t JOIN curated h ON t.source = h.source AND t.sensor_type = 'temperature' AND h.sensor_type = 'humidity'
     AND h.event_time BETWEEN t.event_time - INTERVAL 1 MINUTE AND t.event_time + INTERVAL 1 MINUTE
)
SELECT DISTINCT ON (source, temperature_time, temperature) * FROM pairs
WHERE temperature_time + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM curated)
ORDER BY source, temperature_time, temperature, abs(epoch_us(humidity_time) - epoch_us(temperature_time)), humidity_time, humidity DESC
