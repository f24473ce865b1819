SELECT run_date, count(*) AS attempts,
       count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome NOT IN ('ok', 'timeout')) AS errors,
       sum(if(outcome = 'ok', 0, elapsed_ms))::BIGINT AS lost_ms,
       quantile_cont(elapsed_ms::DOUBLE, 0.5) FILTER (outcome = 'ok') AS median_ms,
       quantile_cont(elapsed_ms::DOUBLE, 0.95) FILTER (outcome = 'ok') AS p95_ms,
       quantile_cont(elapsed_ms::DOUBLE, 0.99) FILTER (outcome = 'ok') AS p99_ms
FROM roster_responses
GROUP BY run_date
