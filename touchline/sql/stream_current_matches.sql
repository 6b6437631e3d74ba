-- uses: current_matches
SELECT league_id, season, file_id, row_no, HomeTeam, AwayTeam, FTHG, FTAG, FTR FROM current_matches
