SELECT team_name, coach_name, count(*) AS own_rows, sum(factor)::BIGINT AS joined_rows, sum(points) AS own_points,
       sum(points * factor) AS joined_points, if(own_points > 0, joined_points / own_points, NULL) AS inflation
FROM (
    SELECT *, if(player_id IS NULL, 1, count(*) OVER (PARTITION BY player_id)) AS factor
    FROM ${incremental_player_stats}
)
LEFT JOIN team_names USING (team_abbreviation)
GROUP BY team_name, coach_name
