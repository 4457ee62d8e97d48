-- silent_site_alarms: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings},
signs AS (
    SELECT source, kafka_ts, lead(kafka_ts) OVER (PARTITION BY source ORDER BY kafka_ts) AS next_sign
    FROM (SELECT DISTINCT source, kafka_ts FROM decoded WHERE source IS NOT NULL)
)
SELECT source, kafka_ts AS silent_since, kafka_ts + INTERVAL 6 HOUR AS alarm_at FROM signs
WHERE (next_sign IS NULL OR next_sign > kafka_ts + INTERVAL 6 HOUR)
  AND kafka_ts + INTERVAL 6 HOUR < (SELECT max("timestamp") FROM sensor_records)
