SELECT response_id, row_no, run_date, try_cast(cells[1] AS BIGINT) AS player_id, cells[2] AS player_name,
       cells[3] AS nickname, numbers[4] AS age, try_cast(cells[5] AS BIGINT) AS team_id, cells[6] AS team_abbreviation,
       numbers[7] AS w_pct, numbers[8] AS mins, numbers[9] AS fg_pct, numbers[10] AS fg3_pct, numbers[11] AS ft_pct,
       numbers[12] AS reb, numbers[13] AS ast, numbers[14] AS stl, numbers[15] AS blk, numbers[16] AS tov,
       numbers[17] AS pts, numbers[18] AS plus_minus
FROM (SELECT *, [try_cast(cell AS DOUBLE) FOR cell IN cells] AS numbers FROM ${checked_rows})
ANTI JOIN ${payload_quarantine} USING (source, response_id)
WHERE source = 'stats'
