-- unit_mismatches: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT sensor AS sensor_type, unit, CAST(count(*) AS BIGINT) AS readings
FROM valid WHERE unit IS NULL OR unit <> rule_unit GROUP BY 1, 2
