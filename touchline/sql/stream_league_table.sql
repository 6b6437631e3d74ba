-- uses: league_table
SELECT league_id, season, team, played, points, goal_diff, position FROM league_table
