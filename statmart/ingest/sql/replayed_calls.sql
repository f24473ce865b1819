-- The calls that three attempts per run and team make on the request log. A call beyond the log is an error.
SELECT run_date, team_id, attempt, response_id, payload, if(outcome IN ('ok', 'timeout'), outcome, 'error') AS result
FROM (SELECT run_date, team_id, unnest([1, 2, 3]) AS attempt
      FROM (SELECT DISTINCT run_date, team_id FROM roster_responses))
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY run_date, team_id ORDER BY requested_at, response_id) AS attempt
    FROM roster_responses
) USING (run_date, team_id, attempt)
QUALIFY attempt <= min(if(outcome = 'ok', attempt, 3)) OVER (PARTITION BY run_date, team_id)
