-- uses: team_games
SELECT league_id, season, team, game_no,
       CASE WHEN game_no >= 3
            THEN res || lag(res, 1) OVER w || lag(res, 2) OVER w
            ELSE res END AS form
FROM team_games
WINDOW w AS (PARTITION BY league_id, season, team ORDER BY game_no)
