-- corrupt_quarantine: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT "partition", "offset", key, record_value AS value, kafka_ts AS "timestamp", reason FROM checked WHERE reason IS NOT NULL
