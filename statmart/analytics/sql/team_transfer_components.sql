WITH RECURSIVE pairs AS (SELECT DISTINCT player_id, team_id FROM fact_player_stats WHERE team_id IS NOT NULL),
links AS (SELECT DISTINCT a.team_id, b.team_id AS other FROM pairs a JOIN pairs b USING (player_id)),
reached AS (
    SELECT DISTINCT team_id, team_id AS origin FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (team_id) WHERE origin < other
), markets AS (SELECT team_id, min(origin) AS market_id FROM reached GROUP BY team_id),
sizes AS (
    SELECT market_id, count(DISTINCT team_id) AS market_teams, count(DISTINCT player_id) AS market_players
    FROM pairs JOIN markets USING (team_id)
    GROUP BY market_id
)
SELECT * FROM markets JOIN sizes USING (market_id)
