WITH logged AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, league_id ORDER BY moment, result = 'ok', id) AS attempt
    FROM (
        SELECT run_date, league_id, fetched_at AS moment, response_id AS id, 'ok' AS result, payload FROM stats_responses
        UNION ALL
        SELECT run_date, league_id, requested_at, failure_id, if(outcome = 'timeout', 'timeout', 'error'), NULL
        FROM stats_failures
    )
)
SELECT run_date, league_id, attempt, id, coalesce(result, 'error') AS result, payload
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM (SELECT DISTINCT run_date, league_id FROM logged))
LEFT JOIN logged USING (run_date, league_id, attempt)
QUALIFY attempt <= coalesce(min(attempt) FILTER (result = 'ok') OVER (PARTITION BY run_date, league_id), 3)
