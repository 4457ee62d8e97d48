-- reading_count: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT CAST(count(*) AS BIGINT) AS readings FROM lake_readings
