-- uses: current_matches
SELECT league_id, season, row_no,
       CASE FTR WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS home_result,
       CASE FTR WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END AS away_result
FROM current_matches
