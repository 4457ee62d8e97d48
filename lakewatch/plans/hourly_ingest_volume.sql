-- hourly_ingest_volume: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT timezone('UTC', date_trunc('hour', kafka_ts AT TIME ZONE 'UTC')) AS ingest_hour,
       CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_records
FROM checked GROUP BY 1
