-- uses: team_games
SELECT league_id, season, team, list(res ORDER BY game_no) AS results,
       list(cum ORDER BY game_no) AS cum_points
FROM (SELECT *, CAST(sum(pts) OVER (PARTITION BY league_id, season, team ORDER BY game_no) AS INTEGER) AS cum
      FROM team_games)
GROUP BY league_id, season, team
