WITH o AS (SELECT topic, partition, "offset" AS off, count(*) AS n, any_value(key) AS k, any_value(value) AS v
           FROM sensor_records GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, k, v ORDER BY off) > 1 AND coalesce(octet_length(v), 0) > 0 AS again FROM o)
SELECT topic, partition, sum(n)::BIGINT, min(off), max(off), (sum(n) - count(*))::BIGINT, max(off) - min(off) + 1 - count(*), count_if(again)::BIGINT
FROM r GROUP BY topic, partition
