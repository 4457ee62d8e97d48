-- corrupt_record_marks: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT "partition", "offset", sensor, value, reason IS NOT NULL AS is_corrupt, reason FROM checked
