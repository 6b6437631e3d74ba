-- uses: current_matches
SELECT DISTINCT league_id, season, HomeTeam AS team FROM current_matches
