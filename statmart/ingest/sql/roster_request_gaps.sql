WITH needed AS (SELECT DISTINCT run_date, team_id, true AS needed FROM ${decode_stats_resultset}
    WHERE team_id IS NOT NULL),
requested AS (
    SELECT r.run_date, team_id, count(*) AS attempts, count_if(outcome = 'ok') AS successes, count(reason) AS unusable
    FROM roster_responses r
    LEFT JOIN ${payload_quarantine} q ON q.source = 'roster' AND q.response_id = r.response_id
    GROUP BY r.run_date, team_id
)
SELECT run_date, team_id, coalesce(requested.attempts, 0) AS attempts,
       CASE WHEN needed.needed IS NULL THEN 'not_needed'
            WHEN successes IS NULL THEN 'not_requested'
            WHEN successes = 0 THEN 'failed'
            WHEN successes = unusable THEN 'unusable'
            ELSE 'answered' END AS status
FROM needed FULL JOIN requested USING (run_date, team_id)
