-- ingestion_lag: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings},
lags AS (SELECT sensor_type, kafka_ts, (epoch_us(kafka_ts) // 1000) - (epoch_us(event_time) // 1000) AS lag_ms
         FROM curated WHERE event_time IS NOT NULL)
SELECT sensor_type, timezone('UTC', date_trunc('hour', kafka_ts AT TIME ZONE 'UTC')) AS ingest_hour,
       CAST(count(*) AS BIGINT) AS readings, avg(lag_ms) AS mean_lag_ms, CAST(max(lag_ms) AS BIGINT) AS max_lag_ms
FROM lags GROUP BY 1, 2
