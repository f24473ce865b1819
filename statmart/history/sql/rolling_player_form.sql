WITH lines AS ${weekly_lines}
SELECT l.run_date, l.player_id, l.team_id, b.run_date AS baseline_date,
       l.mins - if(b.run_date IS NULL, 0, b.mins) AS recent_minutes,
       CASE WHEN recent_minutes > 0 THEN (l.production - if(b.run_date IS NULL, 0, b.production)) / recent_minutes END
           AS recent_impact,
       l.impact AS season_impact
FROM lines l ASOF LEFT JOIN lines b
      ON b.player_id = l.player_id AND b.team_id = l.team_id AND l.run_date - 28 >= b.run_date
