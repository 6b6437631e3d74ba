-- uses: current_matches
SELECT league_id, season, row_no, reason FROM (
  SELECT league_id, season, row_no, 'null_goals' AS reason FROM current_matches
   WHERE FTHG IS NULL OR FTAG IS NULL
  UNION ALL SELECT league_id, season, row_no, 'bad_result' FROM current_matches
   WHERE FTR IS NULL OR FTR NOT IN ('H', 'D', 'A')
  UNION ALL SELECT league_id, season, row_no, 'result_mismatch' FROM current_matches
   WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL
     AND FTR IS DISTINCT FROM (CASE WHEN FTHG > FTAG THEN 'H' WHEN FTHG < FTAG THEN 'A' ELSE 'D' END)
  UNION ALL SELECT league_id, season, row_no, 'null_date' FROM current_matches WHERE Date IS NULL
  UNION ALL SELECT league_id, season, row_no, 'same_team' FROM current_matches WHERE HomeTeam = AwayTeam
  UNION ALL SELECT league_id, season, row_no, 'team_whitespace' FROM current_matches
   WHERE regexp_matches(HomeTeam, '^\s|\s$') OR regexp_matches(AwayTeam, '^\s|\s$')
  UNION ALL SELECT league_id, season, row_no, 'negative' FROM current_matches
   WHERE least(FTHG, FTAG, HTHG, HTAG, HS, "AS", HST, AST, HF, AF, HC, AC, HY, AY, HR, AR) < 0)
