-- uses: current_matches
SELECT c.league_id, c.season, c.row_no,
       CAST(c.row_no // (l.n_teams // 2) + 1 AS INTEGER) AS mw,
       c.Country, c.Div, c.Date, c.Time, c.HomeTeam, c.AwayTeam, c.FTHG, c.FTAG, c.FTR,
       c.HTHG, c.HTAG, c.HTR, c.Referee, c.HS, c."AS", c.HST, c.AST, c.HF, c.AF, c.HC, c.AC,
       c.HY, c.AY, c.HR, c.AR
FROM current_matches c
JOIN leagues l USING (league_id)
JOIN (SELECT league_id, season, count(*) AS n FROM current_matches GROUP BY ALL) s
  USING (league_id, season)
WHERE s.n = l.n_teams * (l.n_teams - 1)
