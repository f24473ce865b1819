-- The result sets that get decoded, with the headers that each must have.
SELECT source, response_id, run_date, set_no, result_set.headers, result_set.rowSet AS row_set,
       if(source = 'stats',
          ['PLAYER_ID', 'PLAYER_NAME', 'NICKNAME', 'AGE', 'TEAM_ID', 'TEAM_ABBREVIATION', 'W_PCT', 'MIN', 'FG_PCT',
           'FG3_PCT', 'FT_PCT', 'REB', 'AST', 'STL', 'BLK', 'TOV', 'PTS', 'PLUS_MINUS'],
          ['TEAM_ID', 'COACH_ID', 'FIRST_NAME', 'LAST_NAME', 'COACH_TYPE']) AS needed
FROM (SELECT *, unnest(result_sets) AS result_set, generate_subscripts(result_sets, 1) AS set_no
      FROM ${parsed_responses})
WHERE if(source = 'stats', set_no = 1, result_set.name = 'Coaches')
