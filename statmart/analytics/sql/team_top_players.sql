SELECT team_id, (row_number() OVER (PARTITION BY team_id ORDER BY impact DESC, player_id))::INT AS place, player_id,
       impact, if(team_pts > 0, pts / team_pts, NULL) AS points_share,
       if(team_mins > 0, mins / team_mins, NULL) AS minutes_share
FROM (
    SELECT *, sum(pts) OVER (PARTITION BY team_id) AS team_pts, sum(mins) OVER (PARTITION BY team_id) AS team_mins
    FROM ${current_lines}
)
WHERE impact IS NOT NULL AND mins >= 48
QUALIFY place <= 3
