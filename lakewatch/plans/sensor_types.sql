-- sensor_types: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT DISTINCT sensor_type FROM lake_readings
