SELECT run_date, league_id, count(*)::INT AS attempts, max(payload) AS payload,
       nullif(arg_max(result, attempt), 'ok') AS error_kind, (sum(wait) - arg_max(wait, attempt))::INT AS wait_seconds
FROM (SELECT *, if(result = 'timeout', 10, 15) AS wait FROM ${replayed_stats_calls})
GROUP BY run_date, league_id
