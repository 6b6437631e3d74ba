-- uses: team_games
SELECT league_id, season, team, game_no, row_no, side FROM team_games
