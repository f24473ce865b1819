-- The statistics responses and the successful roster responses, with their result sets; null if unreadable.
SELECT * EXCLUDE (body),
       CASE WHEN json_type(body, '$.resultSets') = 'ARRAY'
            THEN from_json(body -> 'resultSets',
                '[{"name": "VARCHAR", "headers": ["VARCHAR"], "rowSet": [["VARCHAR"]]}]')
       END AS result_sets
FROM (
    SELECT 'stats' AS source, response_id, run_date, league_id, try_cast(payload AS JSON) AS body FROM stats_responses
    UNION ALL
    SELECT 'roster', response_id, run_date, league_id, try_cast(payload AS JSON) FROM roster_responses
    WHERE outcome = 'ok'
)
