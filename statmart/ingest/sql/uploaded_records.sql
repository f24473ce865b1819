-- Every record of the expected uploads, typed. In a layout, i is an id, n a number and t any text.
WITH lines AS (
    SELECT * EXCLUDE (csv_text, all_lines), unnest(all_lines) AS record_text,
           generate_subscripts(all_lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS all_lines FROM ${expected_uploads})
), records AS (
    SELECT *,
           CASE table_name WHEN 'dim_players' THEN 'ittn' WHEN 'dim_teams' THEN 'it' WHEN 'dim_coaches' THEN 'iitt'
                ELSE 'iinnnnnnnnnnnnt' END AS layout,
           regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS closed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS f
    FROM lines
    WHERE line_no > 1 AND record_text <> ''
), typed AS (
    SELECT *, [if(regexp_full_match(field, '-?\d+'), try_cast(field AS BIGINT), NULL) FOR field IN f] AS i,
           [try_cast(field AS DOUBLE) FOR field IN f] AS n, if(table_name = 'fact_player_stats', n, NULL) AS m
    FROM records
)
SELECT file_id, line_no, file_name, table_name, in_force, record_text, league_id, run_date,
       if(table_name IN ('fact_player_stats', 'dim_players'), i[1], NULL) AS player_id,
       CASE table_name WHEN 'fact_player_stats' THEN i[2] WHEN 'dim_players' THEN NULL ELSE i[1] END AS team_id,
       if(table_name = 'dim_coaches', i[2], NULL) AS coach_id,
       if(table_name = 'dim_players', f[2], NULL) AS player_name,
       if(table_name = 'dim_players', f[3], NULL) AS nickname,
       if(table_name = 'dim_players', n[4], NULL) AS age,
       if(table_name = 'dim_teams', f[2], NULL) AS team_abbreviation,
       if(table_name = 'dim_coaches', f[3], NULL) AS first_name,
       if(table_name = 'dim_coaches', f[4], NULL) AS last_name,
       m[3] AS w_pct, m[4] AS mins, m[5] AS fg_pct, m[6] AS fg3_pct, m[7] AS ft_pct, m[8] AS reb, m[9] AS ast,
       m[10] AS stl, m[11] AS blk, m[12] AS tov, m[13] AS pts, m[14] AS plus_minus,
       if(table_name = 'fact_player_stats', run_date::TIMESTAMP, NULL) AS loaded_at,
       CASE WHEN NOT closed OR len(f) <> len(layout) THEN 'field_count'
            WHEN list_bool_or([
                f[k] IS NOT NULL AND CASE layout[k]
                    WHEN 'i' THEN i[k] IS NULL WHEN 'n' THEN isfinite(n[k]) IS NOT TRUE END
                FOR k IN range(1, len(layout) + 1)
            ]) THEN 'bad_value' END AS reason
FROM typed
