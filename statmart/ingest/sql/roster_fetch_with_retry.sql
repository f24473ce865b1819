SELECT run_date, team_id, count(*)::INT AS attempts, max(payload) FILTER (result = 'ok') AS payload,
       nullif(arg_max(result, attempt), 'ok') AS error_kind, (sum(wait) - arg_max(wait, attempt))::INT AS wait_seconds
FROM (SELECT *, if(result = 'timeout', 10, 15) AS wait FROM ${replayed_calls})
GROUP BY run_date, team_id
