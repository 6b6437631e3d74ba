-- uses: current_matches
WITH s AS (
  SELECT HomeTeam AS team, 'H' AS side, CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts,
         FTHG AS goals FROM current_matches WHERE FTR IN ('H', 'D', 'A')
  UNION ALL
  SELECT AwayTeam, 'A', CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END, FTAG
  FROM current_matches WHERE FTR IN ('H', 'D', 'A'))
SELECT team,
       count(*) FILTER (WHERE side = 'H') AS home_games,
       CAST(coalesce(sum(pts) FILTER (WHERE side = 'H'), 0) AS BIGINT) AS home_points,
       CAST(coalesce(sum(goals) FILTER (WHERE side = 'H'), 0) AS BIGINT) AS home_goals,
       count(*) FILTER (WHERE side = 'A') AS away_games,
       CAST(coalesce(sum(pts) FILTER (WHERE side = 'A'), 0) AS BIGINT) AS away_points,
       CAST(coalesce(sum(goals) FILTER (WHERE side = 'A'), 0) AS BIGINT) AS away_goals
FROM s GROUP BY team
