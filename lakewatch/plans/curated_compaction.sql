-- curated_compaction: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT sensor_type, value, unit, event_time, is_anomaly, source, year, month, day FROM lake_readings
