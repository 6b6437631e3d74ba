-- uses: current_matches
SELECT league_id, season, row_no, HomeTeam, AwayTeam, FTHG, FTAG, FTR
FROM current_matches
QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY row_no DESC) <= 5
