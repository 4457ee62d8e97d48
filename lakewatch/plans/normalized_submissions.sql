-- normalized_submissions: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {submissions}
SELECT request_id, sensor, value, unit, "timestamp", source, anomaly FROM normalized
