-- unknown_sensor_kinds: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT sensor, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS with_value
FROM checked WHERE is_object AND rule_sensor IS NULL GROUP BY 1
