-- uses: current_matches
SELECT league_id, season, team, row_no, side, gd, res,
       CASE res WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts,
       CAST(row_number() OVER (PARTITION BY league_id, season, team ORDER BY row_no, so) AS INTEGER) AS game_no,
       count(*) OVER (PARTITION BY league_id, season, team) AS cnt
FROM (SELECT league_id, season, row_no, 'H' AS side, 0 AS so, HomeTeam AS team, FTHG - FTAG AS gd,
             CASE FTR WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS res FROM current_matches
      UNION ALL
      SELECT league_id, season, row_no, 'A', 1, AwayTeam, FTAG - FTHG,
             CASE FTR WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END FROM current_matches)
