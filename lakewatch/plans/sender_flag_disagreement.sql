-- sender_flag_disagreement: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT sensor AS sensor_type, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE is_anomaly_detected) AS BIGINT) AS rule_anomalies,
       CAST(count(*) FILTER (WHERE anomaly = false AND is_anomaly_detected) AS BIGINT) AS sender_false_rule_true,
       CAST(count(*) FILTER (WHERE anomaly = true AND NOT is_anomaly_detected) AS BIGINT) AS sender_true_rule_false,
       CAST(count(*) FILTER (WHERE anomaly IS NULL) AS BIGINT) AS sender_null
FROM valid GROUP BY 1
