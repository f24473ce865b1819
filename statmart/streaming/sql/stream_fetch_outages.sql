WITH failures AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY league_id ORDER BY requested_at) + INTERVAL 5 MINUTE
           AS opens
    FROM roster_responses
    WHERE outcome <> 'ok'
)
SELECT league_id, min(requested_at) AS first_failure_at, max(requested_at) AS last_failure_at, count(*) AS failures,
       count(*) FILTER (outcome = 'timeout') AS timeouts, count(DISTINCT team_id) AS teams,
       sum(elapsed_ms)::BIGINT AS lost_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY league_id ORDER BY requested_at) AS outage FROM failures)
GROUP BY league_id, outage
