-- uses: current_matches
WITH names AS (
  SELECT league_id, name, count(*) AS n_games
  FROM (SELECT league_id, HomeTeam AS name FROM current_matches UNION ALL SELECT league_id, AwayTeam FROM current_matches)
  GROUP BY league_id, name)
SELECT league_id, name, n_games,
       first_value(name) OVER (PARTITION BY league_id, lower(trim(name)) ORDER BY n_games DESC, name) AS team
FROM names
