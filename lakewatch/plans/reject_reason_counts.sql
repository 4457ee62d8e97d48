-- reject_reason_counts: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_date, reason, CAST(count(*) AS BIGINT) AS records
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
