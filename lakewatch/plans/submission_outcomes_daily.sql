-- submission_outcomes_daily: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {submissions}
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, status, reason, CAST(count(*) AS BIGINT) AS requests
FROM outcomes GROUP BY 1, 2, 3
