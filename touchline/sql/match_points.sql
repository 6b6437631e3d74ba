-- uses: current_matches
SELECT league_id, season, row_no,
       CAST(CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER) AS home_points,
       CAST(CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER) AS away_points
FROM current_matches WHERE FTR IN ('H', 'D', 'A')
