-- uses: current_matches
WITH p AS (
  SELECT league_id, least(HomeTeam, AwayTeam) AS team_a, greatest(HomeTeam, AwayTeam) AS team_b,
         CASE WHEN HomeTeam < AwayTeam THEN FTHG ELSE FTAG END AS ga,
         CASE WHEN HomeTeam < AwayTeam THEN FTAG ELSE FTHG END AS gb
  FROM current_matches
  WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL AND HomeTeam <> AwayTeam)
SELECT league_id, team_a, team_b, count(*) AS matches,
       CAST(sum(CASE WHEN ga > gb THEN 1 ELSE 0 END) AS BIGINT) AS wins_a,
       CAST(sum(CASE WHEN ga < gb THEN 1 ELSE 0 END) AS BIGINT) AS wins_b,
       CAST(sum(CASE WHEN ga = gb THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b
FROM p GROUP BY ALL
