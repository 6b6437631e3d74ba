-- uses: current_matches
WITH k AS (SELECT * FROM current_matches
           WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL AND HS IS NOT NULL AND "AS" IS NOT NULL
             AND HST IS NOT NULL AND AST IS NOT NULL)
SELECT league_id, season, row_no, 'H' AS side, HomeTeam AS team, Date AS date,
       CAST(CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS INTEGER) AS points,
       FTHG AS goals_for, FTAG AS goals_against, HS AS shots_for, "AS" AS shots_against,
       HST AS on_target_for, AST AS on_target_against FROM k
UNION ALL
SELECT league_id, season, row_no, 'A', AwayTeam, Date,
       CAST(CASE FTR WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 3 END AS INTEGER),
       FTAG, FTHG, "AS", HS, AST, HST FROM k
