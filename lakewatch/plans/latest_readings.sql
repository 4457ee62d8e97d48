-- latest_readings: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT sensor, value, unit, "timestamp", source, anomaly FROM decoded WHERE sensor = 'temperature'
ORDER BY coalesce("timestamp", 0) DESC, isnan(value) DESC NULLS LAST, value DESC NULLS LAST, unit ASC NULLS FIRST, source ASC NULLS FIRST, anomaly ASC NULLS FIRST LIMIT 1
