-- late_ingest_days: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings},
days AS (SELECT sensor_type, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
                CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_date
         FROM curated WHERE event_time IS NOT NULL)
SELECT sensor_type, event_date, ingest_date, CAST(count(*) AS BIGINT) AS readings
FROM days WHERE ingest_date > event_date GROUP BY 1, 2, 3
