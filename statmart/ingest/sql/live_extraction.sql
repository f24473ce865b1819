WITH quarantine AS MATERIALIZED ${payload_quarantine},
pairs AS (
    SELECT run_date, league_id, count(*) AS calls, max(id) FILTER (result = 'ok') AS answer
    FROM ${replayed_stats_calls}
    GROUP BY ALL
), lines AS MATERIALIZED (SELECT response_id AS answer, * FROM ${decode_stats_resultset}),
roster_calls AS (
    SELECT answer, team_id, if(result = 'ok', response_id, NULL) AS roster
    FROM (SELECT DISTINCT answer, run_date, team_id FROM lines WHERE team_id IS NOT NULL)
    JOIN ${replayed_calls} USING (run_date, team_id)
), teams AS (
    SELECT answer, if(count(c.team_id) = 0, 3, count(c.team_id)) AS calls,
           max(roster) IS NULL OR max(roster) IN (SELECT response_id FROM quarantine WHERE source = 'roster') AS missing
    FROM (SELECT DISTINCT answer, team_id FROM lines WHERE team_id IS NOT NULL)
    LEFT JOIN roster_calls c USING (answer, team_id)
    GROUP BY answer, team_id
), coaches AS (
    SELECT DISTINCT answer, s.team_id, coach_id
    FROM roster_calls JOIN ${decode_coach_resultsets} s ON s.response_id = roster
    WHERE coach_type = 'Head Coach'
), facts AS (FROM lines QUALIFY row_number() OVER (PARTITION BY answer, player_id, team_id ORDER BY row_no) = 1)
SELECT run_date, league_id,
       CASE WHEN answer IS NULL THEN 'fetch_failed'
            WHEN answer IN (SELECT response_id FROM quarantine WHERE source = 'stats') THEN 'unusable'
            ELSE 'landed' END AS status,
       p.calls + (SELECT coalesce(sum(calls), 0) FROM teams WHERE answer = p.answer)::BIGINT AS calls,
       (SELECT count(*) FROM teams WHERE answer = p.answer AND missing) AS rosters_missing,
       (SELECT count(*) FROM facts WHERE answer = p.answer) AS fact_rows,
       (SELECT count(DISTINCT [player_id]) FROM facts WHERE answer = p.answer) AS player_rows,
       (SELECT count(DISTINCT [team_id]) FROM facts WHERE answer = p.answer) AS team_rows,
       (SELECT count(*) FROM coaches WHERE answer = p.answer) AS coach_rows,
       (SELECT sum(pts) FROM facts WHERE answer = p.answer) AS total_points
FROM pairs p
