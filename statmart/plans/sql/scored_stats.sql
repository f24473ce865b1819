-- The incremental table with each row's own score.
SELECT *,
       CASE WHEN minutes_played > 0
            THEN (points + rebounds + assists + steals + blocks - turnovers) / minutes_played
       END AS player_impact_score
FROM ${incremental_player_stats}
