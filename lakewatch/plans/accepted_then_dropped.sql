-- accepted_then_dropped: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {submissions}
SELECT request_id, sensor, value, valid_min, valid_max FROM normalized
WHERE NOT (value BETWEEN valid_min AND valid_max)
