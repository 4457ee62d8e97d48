-- latest_reading_stream: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY coalesce("timestamp", 0) DESC, isnan(value) DESC NULLS LAST, value DESC NULLS LAST, unit ASC NULLS FIRST, source ASC NULLS FIRST, anomaly ASC NULLS FIRST) AS rn
    FROM decoded WHERE sensor IN (SELECT sensor FROM sensor_rules)
)
SELECT sensor, value, unit, "timestamp", source, anomaly FROM ranked WHERE rn = 1
